SELECT * FROM labels WHERE year(snapshot_date) = 2023
UNION ALL
SELECT loan_id, customer_id, CASE WHEN dpd >= 60 THEN 1 ELSE 0 END, '60dpd_9mob', snapshot_date
FROM silver
WHERE year(snapshot_date) = 2024 AND mob = 9
