SELECT
    loan_id,
    today AS snapshot_date,
    CAST(count(*) FILTER (age <= 2) AS INTEGER) AS months_seen_3m,
    CAST(count(*) FILTER (age <= 2 AND paid_amt < due_amt) AS INTEGER) AS short_payments_3m,
    sum(paid_amt) FILTER (age <= 2) / NULLIF(sum(due_amt) FILTER (age <= 2), 0) AS paid_ratio_3m,
    max(dpd) FILTER (age <= 2) AS max_dpd_3m,
    CAST(min(age) FILTER (bad) AS INTEGER) AS months_since_bad
FROM (
    SELECT this.snapshot_date AS today, date_diff('month', past.snapshot_date, today) AS age, past.*
    FROM loan_months AS this
    JOIN loan_months AS past ON past.loan_id = this.loan_id
        AND past.snapshot_date <= this.snapshot_date
)
GROUP BY loan_id, today
