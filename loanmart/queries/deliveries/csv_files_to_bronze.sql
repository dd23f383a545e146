SELECT
    file_id, loan_id, customer_id, raw.loan_start_date, raw.tenure, raw.installment_num,
    raw.loan_amt, raw.due_amt, raw.paid_amt, raw.overdue_amt, raw.balance, snapshot_date
FROM file_records_with_arrears SEMI JOIN calendar USING (snapshot_date)
