SELECT
    loan_id, snapshot_date, due_amt, overdue_amt, mob, installments_missed, first_missed_date, dpd,
    CAST(bad AS INTEGER) AS dpd_flag
FROM ledger_with_arrears
