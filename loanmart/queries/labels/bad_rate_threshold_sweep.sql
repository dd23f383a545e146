SELECT
    min_dpd,
    mob,
    count(*) AS row_count,
    count(*) FILTER (dpd >= min_dpd) AS bad_rows,
    bad_rows / row_count AS bad_rate
FROM (
    SELECT mob, dpd, unnest((SELECT list_distinct(list(min_dpd)) FROM label_definitions)) AS min_dpd
    FROM silver
    WHERE loan_start_date < DATE '2024-01-01'
)
GROUP BY min_dpd, mob
