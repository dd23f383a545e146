SELECT * FROM bronze_layer WHERE snapshot_date = DATE '2024-12-01'
