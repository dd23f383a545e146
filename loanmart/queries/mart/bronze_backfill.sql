SELECT * FROM bronze_layer
