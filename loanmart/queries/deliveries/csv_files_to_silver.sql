SELECT
    file_id, loan_id, customer_id, loan_start_date, tenure, installment_num, loan_amt, due_amt,
    paid_amt, overdue_amt, balance, snapshot_date, branch,
    coalesce(CAST(NULLIF(regexp_extract(late_fee,
        '\A[\x00- ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?Infinity)[\x00- ]*\z', 1), '') AS DOUBLE),
        0)
        AS late_fee,
    mob, installments_missed, first_missed_date, dpd
FROM file_records_with_arrears SEMI JOIN calendar USING (snapshot_date)
