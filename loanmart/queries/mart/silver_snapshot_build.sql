SELECT * FROM silver_layer WHERE snapshot_date = DATE '2024-12-01'
