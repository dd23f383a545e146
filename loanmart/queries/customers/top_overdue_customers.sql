SELECT
    snapshot_date,
    CAST(row_number() OVER (
        PARTITION BY snapshot_date ORDER BY sum(overdue_amt) DESC, customer_id
    ) AS INTEGER) AS place,
    customer_id,
    sum(overdue_amt) AS overdue_total,
    count(*) AS overdue_loans
FROM loan_months
WHERE customer_id IS NOT NULL AND overdue_amt > 0
GROUP BY snapshot_date, customer_id
QUALIFY place <= 20
