SELECT
    from_bucket,
    to_bucket,
    count(*) AS move_count,
    sum(balance) AS balance_total,
    count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS roll_rate
FROM moves
GROUP BY from_bucket, to_bucket
