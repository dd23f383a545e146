SELECT
    mob,
    cutoff_dpd,
    count(*) AS loan_count,
    count(*) FILTER (coalesce(dpd >= cutoff_dpd, false) <> ends_bad) AS error_count,
    count(*) FILTER (bad <> ends_bad) AS errors_at_30
FROM early_months
JOIN (SELECT DISTINCT mob, dpd AS cutoff_dpd FROM early_months WHERE dpd > 0) USING (mob)
GROUP BY mob, cutoff_dpd
QUALIFY row_number() OVER (PARTITION BY mob ORDER BY error_count, cutoff_dpd) = 1
