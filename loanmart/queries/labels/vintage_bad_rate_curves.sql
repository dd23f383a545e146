SELECT
    CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage,
    mob,
    count(*) AS row_count,
    count(*) FILTER (bad) AS bad_rows,
    bad_rows / row_count AS bad_rate,
    coalesce(sum(loan_amt) FILTER (bad), 0) / NULLIF(sum(loan_amt), 0) AS amount_bad_rate
FROM silver
WHERE loan_start_date IS NOT NULL
GROUP BY vintage, mob
