SELECT *, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag
FROM silver_layer
WHERE installment_num = 10 AND loan_start_date < DATE '2024-01-01'
