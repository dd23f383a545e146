SELECT
    snapshot_date,
    count(*) AS row_count,
    count(DISTINCT file_id) AS file_count,
    count(DISTINCT loan_id) AS loan_count
FROM file_records_with_arrears
WHERE snapshot_date IS NOT NULL
GROUP BY snapshot_date
