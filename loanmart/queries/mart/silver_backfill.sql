SELECT * FROM silver_layer
