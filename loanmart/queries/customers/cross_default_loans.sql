SELECT loan_id, snapshot_date, customer_id, balance, bad_loans, worst_dpd, worst_loan_id
FROM loan_months
JOIN (
    SELECT
        customer_id,
        snapshot_date,
        count(*) AS bad_loans,
        max(dpd) AS worst_dpd,
        first(loan_id ORDER BY dpd DESC, loan_id) AS worst_loan_id
    FROM loan_months
    WHERE bad
    GROUP BY customer_id, snapshot_date
) USING (customer_id, snapshot_date)
WHERE NOT bad
