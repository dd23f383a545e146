WITH marked AS (
    SELECT
        snapshot_date, customer_id, mob,
        customer_id IS NOT NULL
            AND max(snapshot_date) OVER (PARTITION BY customer_id) < DATE '2024-01-01' AS expired
    FROM silver
),
snapshots AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer, snapshot_date FROM calendar
)
SELECT
    layer,
    snapshots.snapshot_date,
    count(mob) AS rows_before,
    count(*) FILTER (NOT expired) AS rows_after,
    count(DISTINCT customer_id) FILTER (expired) AS customers_erased,
    count(*) FILTER (expired) > 0 AS rewritten
FROM snapshots LEFT JOIN marked
    ON snapshots.snapshot_date = marked.snapshot_date AND (layer != 'gold' OR mob = 6)
GROUP BY layer, snapshots.snapshot_date
