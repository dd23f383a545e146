SELECT
    loan_id,
    count(*) FILTER (mob = 6) AS label_rows,
    count(*) FILTER (mob = 6 AND bad) AS bad_rows,
    CASE
        WHEN bool_and(mob < 6) THEN 'not_reached'
        WHEN bool_and(mob > 6) THEN 'already_past'
        WHEN label_rows = 0 THEN 'skipped'
        WHEN bad_rows = label_rows THEN 'bad'
        WHEN bad_rows > 0 THEN 'conflicting'
        WHEN bool_or(mob = 6 AND overdue_amt > 0) THEN 'good_but_overdue'
        ELSE 'good'
    END AS status
FROM silver
WHERE loan_id IS NOT NULL
GROUP BY loan_id
