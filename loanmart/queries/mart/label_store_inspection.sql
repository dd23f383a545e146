SELECT
    count(*) AS row_count,
    count(*) FILTER (label = 1) AS bad_count,
    count(DISTINCT snapshot_date) AS snapshot_count,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot
FROM labels
