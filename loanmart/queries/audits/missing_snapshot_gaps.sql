SELECT
    after.loan_id,
    CAST(before.snapshot_date + INTERVAL 1 MONTH AS DATE) AS gap_start,
    CAST(after.snapshot_date - INTERVAL 1 MONTH AS DATE) AS gap_end,
    CAST(date_diff('month', before.snapshot_date, after.snapshot_date) - 1 AS INTEGER)
        AS months_missing,
    before.mob AS mob_before,
    after.mob AS mob_after,
    before.mob < 6 AND after.mob > 6 AS skips_label
FROM loan_months AS after
ASOF JOIN loan_months AS before
    ON after.loan_id = before.loan_id AND after.snapshot_date > before.snapshot_date
WHERE months_missing > 0
