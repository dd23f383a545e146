WITH winners AS (
    SELECT calendar.snapshot_date AS known_on, silver.*
    FROM calendar JOIN silver
        ON silver.snapshot_date
            BETWEEN calendar.snapshot_date - INTERVAL 5 MONTH AND calendar.snapshot_date
        AND received_at < calendar.snapshot_date + INTERVAL 1 DAY
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY known_on, loan_id, silver.snapshot_date
        ORDER BY received_at DESC, overdue_amt DESC, due_amt DESC, paid_amt DESC, balance DESC,
            loan_amt DESC, installment_num DESC, tenure DESC,
            loan_start_date DESC NULLS LAST, customer_id DESC NULLS LAST
    ) = 1
)
SELECT
    customer_id,
    known_on AS snapshot_date,
    count(DISTINCT loan_id) AS loans_6m,
    count(DISTINCT loan_id) FILTER (bad) AS bad_loans_6m,
    max(dpd) AS max_dpd_6m,
    sum(CAST(paid_amt AS DOUBLE)) / NULLIF(sum(CAST(due_amt AS DOUBLE)), 0) AS paid_ratio_6m,
    last_seen,
    sum(CAST(balance AS DOUBLE)) FILTER (month = last_seen) AS last_balance
FROM (
    SELECT
        * RENAME (snapshot_date AS month),
        max(snapshot_date) OVER (PARTITION BY customer_id, known_on) AS last_seen
    FROM winners
    WHERE customer_id IS NOT NULL
)
GROUP BY customer_id, known_on, last_seen
