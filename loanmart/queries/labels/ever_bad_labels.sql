SELECT
    this.loan_id,
    this.snapshot_date,
    this.customer_id,
    CAST(this.bad AS INTEGER) AS label,
    CAST(bool_or(past.bad) AS INTEGER) AS ever_label,
    min(past.snapshot_date) FILTER (past.bad) AS first_bad_date,
    max(past.dpd) AS max_dpd,
    CAST(count(*) AS INTEGER) AS months_seen
FROM loan_months AS this
JOIN loan_months AS past ON past.loan_id = this.loan_id AND past.snapshot_date <= this.snapshot_date
WHERE this.mob = 6
GROUP BY ALL
