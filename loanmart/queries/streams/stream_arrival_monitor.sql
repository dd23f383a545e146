SELECT
    arrival_day,
    count(*) AS row_count,
    count(*) FILTER (snapshot_date IS NULL) AS undated_rows,
    count(*) FILTER (arrival_day > snapshot_date) AS late_rows,
    CAST(max(arrival_day - snapshot_date) AS INTEGER) AS max_lag_days
FROM (SELECT CAST(received_at AS DATE) AS arrival_day, snapshot_date FROM typed_ledger)
GROUP BY arrival_day
