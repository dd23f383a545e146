SELECT
    CAST(row_number() OVER (
        ORDER BY snapshot_date, loan_id NULLS LAST, customer_id NULLS LAST, label
    ) AS INTEGER) AS row_no,
    *
FROM labels
QUALIFY row_no <= 20
