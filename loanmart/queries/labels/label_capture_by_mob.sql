SELECT
    mob,
    count(*) FILTER (bad AND ends_bad) AS true_bad,
    count(*) FILTER (bad AND NOT ends_bad) AS false_bad,
    count(*) FILTER (NOT bad AND ends_bad) AS missed_bad,
    count(*) FILTER (NOT bad AND NOT ends_bad) AS true_good,
    true_bad / NULLIF(true_bad + false_bad, 0) AS hit_rate,
    true_bad / NULLIF(true_bad + missed_bad, 0) AS capture_rate
FROM early_months
GROUP BY mob
