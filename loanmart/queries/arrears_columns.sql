-- The silver rules on typed rows: count missed installments, fill numbers, then date the arrears.
SELECT
    *,
    CASE WHEN installments_missed > 0
        THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date,
    CAST(CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END AS INTEGER)
        AS dpd
FROM (
    SELECT
        typed.* REPLACE (
            coalesce(tenure, 0) AS tenure,
            coalesce(installment_num, 0) AS installment_num,
            coalesce(NULLIF(loan_amt, FLOAT 'NaN'), 0) AS loan_amt,
            coalesce(NULLIF(due_amt, FLOAT 'NaN'), 0) AS due_amt,
            coalesce(NULLIF(paid_amt, FLOAT 'NaN'), 0) AS paid_amt,
            coalesce(NULLIF(overdue_amt, FLOAT 'NaN'), 0) AS overdue_amt,
            coalesce(NULLIF(balance, FLOAT 'NaN'), 0) AS balance
        ),
        coalesce(typed.installment_num, 0) AS mob,
        coalesce(TRY_CAST(ceil(
            CAST(typed.overdue_amt AS DOUBLE) / NULLIF(CAST(typed.due_amt AS DOUBLE), 0)
        ) AS INTEGER), 0) AS installments_missed
    FROM ($typed) AS typed
)
