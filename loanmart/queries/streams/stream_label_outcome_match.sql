SELECT DISTINCT
    early.loan_id,
    early.snapshot_date,
    CAST(early.bad AS INTEGER) AS label,
    CAST(late.bad AS INTEGER) AS outcome,
    late.snapshot_date AS outcome_date
FROM silver AS early
JOIN silver AS late
    ON late.loan_id = early.loan_id AND late.snapshot_date = early.snapshot_date + INTERVAL 4 MONTH
WHERE early.mob = 6 AND late.mob = 10
