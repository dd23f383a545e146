WITH loans AS (
    SELECT
        bool_or(bad) AS turned_bad,
        date_diff('month', min(snapshot_date), coalesce(min(snapshot_date) FILTER (bad),
            max(snapshot_date)))
            AS duration
    FROM loan_months
    GROUP BY loan_id
    HAVING arg_min(mob, snapshot_date) = 0
),
steps AS (
    SELECT
        CAST(duration AS INTEGER) AS months_elapsed,
        (SELECT count(*) FROM loans AS other WHERE other.duration >= loans.duration) AS at_risk,
        count(*) FILTER (turned_bad) AS went_bad,
        count(*) FILTER (NOT turned_bad) AS censored
    FROM loans
    GROUP BY duration
)
SELECT *, product(1 - went_bad / at_risk) OVER (ORDER BY months_elapsed) AS survival FROM steps
