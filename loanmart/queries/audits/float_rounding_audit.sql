WITH exact AS (
    SELECT
        *,
        TRY_CAST(numbers[4] AS DECIMAL(18, 2)) AS exact_due,
        TRY_CAST(numbers[6] AS DECIMAL(18, 2)) AS exact_overdue,
        CAST(CAST(exact_due AS DECIMAL(38, 2)) * 100 AS BIGINT) AS due_cents,
        CAST(CAST(exact_overdue AS DECIMAL(38, 2)) * 100 AS BIGINT) AS overdue_cents,
        (overdue_cents + due_cents - 1) // NULLIF(due_cents, 0) AS exact_missed
    FROM silver
)
SELECT
    loan_id, snapshot_date, mob, exact_due, exact_overdue, installments_missed, exact_missed, dpd,
    CAST(snapshot_date - CAST(snapshot_date - to_months(CAST(exact_missed AS INTEGER)) AS DATE)
        AS INTEGER)
        AS exact_dpd
FROM exact
WHERE exact_due > 0 AND exact_overdue > 0 AND installments_missed <> exact_missed
