SELECT
    loan_id, customer_id, CASE WHEN dpd >= min_dpd THEN 1 ELSE 0 END AS label, label_def,
    snapshot_date
FROM silver JOIN definitions ON mob = at_mob
