SELECT
    loan.loan_id,
    loan.customer_id,
    loan.snapshot_date AS first_snapshot,
    count(earlier.loan_id) AS prior_labels,
    count(*) FILTER (earlier.bad) AS prior_bads,
    max(earlier.snapshot_date) FILTER (earlier.bad) AS last_bad_date
FROM (
    SELECT * FROM loan_months
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) = 1
) AS loan
LEFT JOIN loan_months AS earlier
    ON earlier.customer_id = loan.customer_id AND earlier.mob = 6
        AND earlier.snapshot_date < loan.snapshot_date
GROUP BY ALL
