SELECT
    loan_id, customer_id,
    NULLIF(raw.loan_start_date, '') AS loan_start_date,
    NULLIF(raw.tenure, '') AS tenure,
    NULLIF(raw.installment_num, '') AS installment_num,
    NULLIF(raw.loan_amt, '') AS loan_amt,
    NULLIF(raw.due_amt, '') AS due_amt,
    NULLIF(raw.paid_amt, '') AS paid_amt,
    NULLIF(raw.overdue_amt, '') AS overdue_amt,
    NULLIF(raw.balance, '') AS balance,
    NULLIF(raw.snapshot_date, '') AS snapshot_date,
    NULLIF(remark, '') AS remark, received_at, faulty_columns
FROM (
    SELECT *, [name FOR name IN [
        CASE WHEN loan_id IS NULL THEN 'loan_id' END,
        CASE WHEN loan_start_date IS NULL AND raw.loan_start_date <> '' THEN 'loan_start_date' END,
        CASE WHEN tenure IS NULL AND raw.tenure <> '' THEN 'tenure' END,
        CASE WHEN installment_num IS NULL AND raw.installment_num <> '' THEN 'installment_num' END,
        CASE WHEN loan_amt IS NULL AND raw.loan_amt <> '' THEN 'loan_amt' END,
        CASE WHEN due_amt IS NULL AND raw.due_amt <> '' THEN 'due_amt' END,
        CASE WHEN paid_amt IS NULL AND raw.paid_amt <> '' THEN 'paid_amt' END,
        CASE WHEN overdue_amt IS NULL AND raw.overdue_amt <> '' THEN 'overdue_amt' END,
        CASE WHEN balance IS NULL AND raw.balance <> '' THEN 'balance' END,
        CASE WHEN snapshot_date IS NULL THEN 'snapshot_date' END
    ] IF name IS NOT NULL] AS faulty_columns
    FROM typed_ledger
)
WHERE len(faulty_columns) > 0
