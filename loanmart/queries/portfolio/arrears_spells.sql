WITH spells AS (
    SELECT
        loan_id,
        min(snapshot_date) AS spell_start,
        max(snapshot_date) AS spell_end,
        CAST(row_number() OVER (PARTITION BY loan_id ORDER BY min(snapshot_date)) AS INTEGER)
            AS spell_no,
        CAST(count(*) AS INTEGER) AS month_count,
        max(overdue_amt) AS max_overdue,
        max(dpd) AS max_dpd
    FROM (
        SELECT
            *,
            year(snapshot_date) * 12 + month(snapshot_date)
                - row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS island
        FROM loan_months
        WHERE overdue_amt > 0
    )
    GROUP BY loan_id, island
)
SELECT
    spells.*,
    CASE
        WHEN next.loan_id IS NOT NULL THEN 'cured'
        WHEN spell_end = DATE '2024-12-01' THEN 'open'
        ELSE 'absent'
    END AS ending
FROM spells
LEFT JOIN loan_months AS next
    ON next.loan_id = spells.loan_id AND next.snapshot_date = spell_end + INTERVAL 1 MONTH
