SELECT
    snapshot_date,
    count(*) AS loan_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (mob = 0) AS new_loans,
    coalesce(sum(loan_amt) FILTER (mob = 0), 0) AS lent_total,
    sum(due_amt) AS due_total,
    sum(paid_amt) AS paid_total,
    sum(overdue_amt) AS overdue_total,
    sum(balance) AS balance_total,
    paid_total / NULLIF(due_total, 0) AS collection_rate,
    coalesce(sum(balance) FILTER (bad), 0) / NULLIF(balance_total, 0) AS bad_balance_share
FROM loan_months
GROUP BY snapshot_date
