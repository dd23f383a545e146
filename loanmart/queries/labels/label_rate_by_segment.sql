SELECT
    coalesce(year_text, 'all') AS start_year,
    coalesce(tenure_text, 'all') AS tenure,
    coalesce(band, 'all') AS size_band,
    count(*) AS label_count,
    count(*) FILTER (bad) AS bad_count,
    count(DISTINCT customer_id) AS customer_count,
    avg(CAST(bad AS INTEGER)) AS bad_rate
FROM (
    SELECT
        coalesce(CAST(year(loan_start_date) AS VARCHAR), 'unknown') AS year_text,
        CAST(tenure AS VARCHAR) AS tenure_text,
        CASE WHEN loan_amt < 5000 THEN 'small' WHEN loan_amt < 20000 THEN 'medium' ELSE 'large' END
            AS band,
        customer_id,
        bad
    FROM silver
    WHERE mob = 6
)
GROUP BY CUBE (year_text, tenure_text, band)
HAVING count(*) > 0
