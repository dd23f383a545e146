SELECT
    customer_id,
    snapshot_date,
    count(*) AS loan_count,
    count(*) FILTER (bad) AS bad_loans,
    sum(balance) AS balance_total,
    sum(overdue_amt) AS overdue_total,
    max(dpd) AS max_dpd,
    sum(balance) / NULLIF(sum(sum(balance)) OVER (PARTITION BY snapshot_date), 0) AS book_share
FROM loan_months
WHERE customer_id IS NOT NULL
GROUP BY customer_id, snapshot_date
