WITH before AS (
    SELECT loan_id, snapshot_date, CAST(bad AS INTEGER) AS old_label, customer_id AS old_customer_id
    FROM loan_months
    WHERE mob = 6
),
after AS (
    SELECT
        loan_id, snapshot_date,
        CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS new_label, customer_id AS new_customer_id
    FROM corrected_months
    WHERE mob = 6
)
SELECT
    loan_id,
    snapshot_date,
    CASE WHEN old_label IS NULL THEN 'insert' WHEN new_label IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    old_label, new_label, old_customer_id, new_customer_id
FROM before FULL JOIN after USING (loan_id, snapshot_date)
WHERE old_label IS DISTINCT FROM new_label OR old_customer_id IS DISTINCT FROM new_customer_id
