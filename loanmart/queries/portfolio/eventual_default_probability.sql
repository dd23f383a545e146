-- Adds up the chances of first reaching 90+ after 1, 2, 3, ... moves, until they vanish.
WITH RECURSIVE chances AS (
    SELECT
        tenure, from_bucket, to_bucket,
        count(*) / sum(count(*)) OVER (PARTITION BY tenure, from_bucket) AS chance
    FROM moves
    WHERE from_bucket <> '90+'
    GROUP BY tenure, from_bucket, to_bucket
),
first_passage AS (
    SELECT tenure, from_bucket AS bucket, chance AS reached FROM chances WHERE to_bucket = '90+'
    UNION ALL
    SELECT chances.tenure, from_bucket, sum(chance * reached)
    FROM first_passage JOIN chances ON chances.tenure = first_passage.tenure AND to_bucket = bucket
    GROUP BY chances.tenure, from_bucket
    HAVING sum(chance * reached) > 1e-18
)
SELECT
    loan_id,
    tenure,
    bucket,
    CASE WHEN bucket = '90+' THEN 1 ELSE coalesce(ever, 0) END AS default_probability,
    default_probability * balance AS balance_at_risk
FROM loan_months
LEFT JOIN (SELECT tenure, bucket, sum(reached) AS ever FROM first_passage GROUP BY ALL)
    USING (tenure, bucket)
WHERE snapshot_date = DATE '2024-12-01'
