WITH running AS (
    SELECT loan_id, snapshot_date, dpd, sum(due_amt) OVER so_far AS due,
        sum(paid_amt) OVER so_far AS paid
    FROM loan_months
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY snapshot_date)
    QUALIFY first_value(mob) OVER so_far = 0
)
SELECT
    this.loan_id,
    this.snapshot_date,
    min(past.snapshot_date) FILTER (past.due - this.paid > 0.05) AS oldest_unpaid_date,
    CAST(coalesce(this.snapshot_date - CAST(oldest_unpaid_date - INTERVAL 1 MONTH AS DATE),
        0) AS INTEGER)
        AS history_dpd,
    this.dpd,
    coalesce(history_dpd = this.dpd, false) AS agrees
FROM running AS this
JOIN running AS past ON past.loan_id = this.loan_id AND past.snapshot_date <= this.snapshot_date
GROUP BY this.loan_id, this.snapshot_date, this.dpd
