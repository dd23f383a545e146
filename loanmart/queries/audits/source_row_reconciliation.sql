WITH fates AS (
    SELECT unnest(['no_date', 'out_of_range', 'off_calendar', 'silver_only', 'label_bad',
        'label_good'])
        AS fate
),
judged AS (
    SELECT
        loan_id,
        CASE
            WHEN snapshot_date IS NULL THEN 'no_date'
            WHEN snapshot_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
                THEN 'out_of_range'
            WHEN day(snapshot_date) <> 1 THEN 'off_calendar'
            WHEN mob <> 6 THEN 'silver_only'
            WHEN bad THEN 'label_bad'
            ELSE 'label_good'
        END AS met
    FROM ledger_with_arrears
)
SELECT fate, count(met) AS row_count, count(DISTINCT loan_id) AS loan_count
FROM fates LEFT JOIN judged ON met = fate
GROUP BY fate
