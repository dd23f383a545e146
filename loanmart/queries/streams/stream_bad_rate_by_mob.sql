SELECT mob, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
    bad_rows / row_count AS bad_rate
FROM silver
WHERE loan_start_date < DATE '2024-01-01'
GROUP BY mob
