SELECT mob, avg(CAST(bad AS INTEGER)) AS bad_rate
FROM silver
WHERE loan_start_date < DATE '2024-01-01' AND installment_num < 10
GROUP BY mob
ORDER BY mob
