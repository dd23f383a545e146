SELECT
    loan_id,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot,
    first(dpd ORDER BY snapshot_date DESC, received_at DESC, dpd DESC NULLS LAST) AS current_dpd,
    max(dpd) AS max_dpd,
    min(snapshot_date) FILTER (bad) AS first_bad_date
FROM ledger_with_arrears
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY loan_id
