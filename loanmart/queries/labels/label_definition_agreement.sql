WITH verdicts AS (
    SELECT loan_id, label_def, coalesce(bool_or(dpd >= min_dpd), false) AS bad
    FROM silver JOIN definitions ON mob = at_mob
    GROUP BY loan_id, label_def
)
SELECT
    a.label_def AS def_a,
    b.label_def AS def_b,
    count(*) FILTER (a.bad AND b.bad) AS both_bad,
    count(*) FILTER (a.bad AND NOT b.bad) AS only_a_bad,
    count(*) FILTER (NOT a.bad AND b.bad) AS only_b_bad,
    count(*) FILTER (NOT a.bad AND NOT b.bad) AS both_good,
    (both_bad + both_good) / count(*) AS agreement
FROM verdicts AS a JOIN verdicts AS b ON a.loan_id = b.loan_id AND a.label_def < b.label_def
GROUP BY def_a, def_b
