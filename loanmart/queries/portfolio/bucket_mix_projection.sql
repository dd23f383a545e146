WITH RECURSIVE states AS (
    SELECT unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown', 'absent']) AS bucket
),
chances AS (
    SELECT from_bucket, to_bucket,
        count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS chance
    FROM moves
    GROUP BY from_bucket, to_bucket
    UNION ALL
    SELECT bucket, bucket, CAST(bucket NOT IN (SELECT from_bucket FROM moves) AS DOUBLE) FROM states
),
mix AS (
    SELECT 0 AS months_ahead, bucket, CAST(count(loan_id) AS DOUBLE) AS expected_loans
    FROM states
    LEFT JOIN (SELECT * FROM loan_months WHERE snapshot_date = DATE '2024-12-01') USING (bucket)
    GROUP BY bucket
    UNION ALL
    SELECT months_ahead + 1, to_bucket, sum(expected_loans * chance)
    FROM mix JOIN chances ON from_bucket = bucket
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_bucket
)
SELECT * FROM mix WHERE months_ahead > 0
