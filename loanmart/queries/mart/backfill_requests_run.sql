WITH counts AS (
    SELECT
        snapshot_date,
        count(*) AS all_rows,
        count(*) FILTER (mob = 6) AS label_rows,
        count(*) FILTER (mob = 6 AND bad) AS bad_rows
    FROM ledger_with_arrears
    GROUP BY snapshot_date
)
SELECT
    request_id,
    CASE
        WHEN first_day IS NULL OR last_day IS NULL THEN 'invalid'
        WHEN count(snapshot_date) = 0 THEN 'empty'
        ELSE 'built'
    END AS status,
    count(snapshot_date) AS snapshot_count,
    CAST(coalesce(sum(all_rows), 0) AS BIGINT) AS bronze_rows,
    CAST(coalesce(sum(all_rows), 0) AS BIGINT) AS silver_rows,
    CAST(coalesce(sum(label_rows), 0) AS BIGINT) AS gold_rows,
    CAST(coalesce(sum(bad_rows), 0) AS BIGINT) AS bad_labels
FROM backfill_requests
LEFT JOIN request_ranges USING (request_id)
LEFT JOIN requested_months USING (request_id)
LEFT JOIN counts USING (snapshot_date)
GROUP BY request_id, first_day, last_day
