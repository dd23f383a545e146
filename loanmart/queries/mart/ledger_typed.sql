SELECT
    loan_id, customer_id, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
    overdue_amt, balance, snapshot_date
FROM typed_ledger
