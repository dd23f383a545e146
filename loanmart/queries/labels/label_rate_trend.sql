WITH monthly AS (
    SELECT
        snapshot_date,
        count(label) AS label_count,
        count(*) FILTER (label = 1) AS bad_count,
        bad_count / NULLIF(label_count, 0) AS bad_rate
    FROM calendar LEFT JOIN labels USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT
    *,
    lag(bad_rate) OVER (ORDER BY snapshot_date) AS previous_rate,
    lag(bad_rate, 12) OVER (ORDER BY snapshot_date) AS year_ago_rate,
    sum(bad_count) OVER recent / NULLIF(sum(label_count) OVER recent, 0) AS rate_3m
FROM monthly
WINDOW recent AS (ORDER BY snapshot_date ROWS 2 PRECEDING)
