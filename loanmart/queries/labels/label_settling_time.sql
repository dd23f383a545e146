WITH first_reports AS (
    SELECT loan_id, snapshot_date, mob, bad
    FROM silver
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date
        ORDER BY received_at, overdue_amt DESC, due_amt DESC, paid_amt DESC, balance DESC,
            loan_amt DESC, installment_num DESC
    ) = 1
),
settled AS (
    SELECT
        snapshot_date,
        CAST(winner.received_at AS DATE) - snapshot_date AS wait,
        first_reports.mob <> 6 OR first_reports.bad <> winner.bad AS overturned
    FROM loan_months AS winner
    JOIN first_reports USING (loan_id, snapshot_date)
    WHERE winner.mob = 6
)
SELECT
    snapshot_date,
    count(*) AS label_count,
    count(*) FILTER (wait <= 0) AS settled_on_time,
    count(*) FILTER (wait <= 7) AS settled_in_7_days,
    count(*) FILTER (wait <= 30) AS settled_in_30_days,
    CAST(max(wait) AS INTEGER) AS longest_wait_days,
    count(*) FILTER (overturned) AS overturned
FROM settled
GROUP BY snapshot_date
