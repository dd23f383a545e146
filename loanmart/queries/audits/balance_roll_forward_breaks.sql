SELECT
    this.loan_id,
    this.snapshot_date,
    this.balance - (CAST(before.balance AS DOUBLE) - this.paid_amt) AS balance_gap,
    this.overdue_amt - greatest(0,
        CAST(before.overdue_amt AS DOUBLE) + this.due_amt - this.paid_amt)
        AS overdue_gap,
    CAST(this.mob AS BIGINT) - before.mob AS mob_step
FROM loan_months AS this
JOIN loan_months AS before
    ON before.loan_id = this.loan_id
        AND before.snapshot_date = this.snapshot_date - INTERVAL 1 MONTH
WHERE abs(balance_gap) > 0.05 OR abs(overdue_gap) > 0.05 OR mob_step <> 1
