SELECT
    change_id,
    loan_id,
    snapshot_date,
    CAST(row_number() OVER trail AS INTEGER) AS version_no,
    changed_at AS valid_from,
    lead(changed_at) OVER trail AS valid_to,
    is_deleted,
    CASE WHEN row_number() OVER trail = 1 THEN loan_months.dpd ELSE lag(dpd_after) OVER trail END
        AS dpd_before,
    dpd_after
FROM (SELECT *, CASE WHEN NOT is_deleted THEN dpd END AS dpd_after FROM corrections)
LEFT JOIN loan_months USING (loan_id, snapshot_date)
WINDOW trail AS (PARTITION BY loan_id, snapshot_date ORDER BY changed_at, change_id)
