SELECT DISTINCT
    loan_id, customer_id,
    NULLIF(raw.loan_start_date, '') AS loan_start_date,
    NULLIF(raw.tenure, '') AS tenure,
    NULLIF(raw.installment_num, '') AS installment_num,
    NULLIF(raw.loan_amt, '') AS loan_amt,
    NULLIF(raw.due_amt, '') AS due_amt,
    NULLIF(raw.paid_amt, '') AS paid_amt,
    NULLIF(raw.overdue_amt, '') AS overdue_amt,
    NULLIF(raw.balance, '') AS balance,
    snapshot_date
FROM typed_ledger
WHERE snapshot_date IS NOT NULL
