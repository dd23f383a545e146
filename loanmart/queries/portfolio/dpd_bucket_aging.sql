SELECT
    snapshot_date,
    bucket,
    count(*) AS loan_count,
    sum(balance) AS balance_total,
    sum(overdue_amt) AS overdue_total,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS loan_share
FROM loan_months
GROUP BY snapshot_date, bucket
