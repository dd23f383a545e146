-- The tables that the SQL statements of the queries build on.
WITH calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))
        AS DATE) AS snapshot_date
),
request_ranges AS (
    SELECT
        request_id,
        TRY_CAST(start_date AS DATE) AS first_day,
        TRY_CAST(end_date AS DATE) AS last_day
    FROM backfill_requests
    WHERE regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?')
        AND regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?')
),
requested_months AS (
    SELECT
        request_id,
        CAST(unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH))
            AS DATE) AS snapshot_date
    FROM request_ranges
),
typed_ledger AS ($typed_loan_ledger),
ledger_with_arrears AS (
    SELECT *, coalesce(dpd >= 30, false) AS bad FROM ($silver_loan_ledger)
),
silver AS (
    SELECT * FROM ledger_with_arrears SEMI JOIN calendar USING (snapshot_date)
),
bronze_layer AS (
    SELECT
        loan_id, customer_id,
        NULLIF(raw.loan_start_date, '') AS loan_start_date,
        NULLIF(raw.tenure, '') AS tenure,
        NULLIF(raw.installment_num, '') AS installment_num,
        NULLIF(raw.loan_amt, '') AS loan_amt,
        NULLIF(raw.due_amt, '') AS due_amt,
        NULLIF(raw.paid_amt, '') AS paid_amt,
        NULLIF(raw.overdue_amt, '') AS overdue_amt,
        NULLIF(raw.balance, '') AS balance,
        snapshot_date, NULLIF(remark, '') AS remark, received_at
    FROM silver
),
silver_layer AS (
    SELECT
        loan_id, customer_id, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
        overdue_amt, balance, snapshot_date, NULLIF(remark, '') AS remark, received_at,
        mob, installments_missed, first_missed_date, dpd
    FROM silver
),
labels AS (
    SELECT loan_id, customer_id, CAST(bad AS INTEGER) AS label, '30dpd_6mob' AS label_def,
        snapshot_date
    FROM silver
    WHERE mob = 6
),
loan_months AS (
    SELECT
        * EXCLUDE (raw, numbers, days, remark),
        count(*) OVER (PARTITION BY loan_id, snapshot_date) AS row_count,
        CASE
            WHEN dpd IS NULL THEN 'unknown'
            WHEN dpd = 0 THEN 'current'
            WHEN dpd <= 29 THEN '1-29'
            WHEN dpd <= 59 THEN '30-59'
            WHEN dpd <= 89 THEN '60-89'
            ELSE '90+'
        END AS bucket
    FROM silver
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date
        ORDER BY received_at DESC, overdue_amt DESC, due_amt DESC, paid_amt DESC, balance DESC,
            loan_amt DESC, installment_num DESC, tenure DESC,
            loan_start_date DESC NULLS LAST, customer_id DESC NULLS LAST
    ) = 1
),
moves AS (
    SELECT this.tenure, this.balance, this.bucket AS from_bucket,
        coalesce(next.bucket, 'absent') AS to_bucket
    FROM loan_months AS this
    LEFT JOIN loan_months AS next
        ON next.loan_id = this.loan_id
            AND next.snapshot_date = this.snapshot_date + INTERVAL 1 MONTH
    WHERE this.snapshot_date < DATE '2024-12-01'
),
completed_by_mob AS (
    SELECT loan_id, mob, dpd, bad
    FROM loan_months
    WHERE loan_start_date < DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY loan_id, mob ORDER BY snapshot_date DESC) = 1
),
early_months AS (
    SELECT early.*, last.bad AS ends_bad
    FROM completed_by_mob AS early
    JOIN completed_by_mob AS last USING (loan_id)
    WHERE early.mob < 10 AND last.mob = 10
),
definitions AS (
    SELECT DISTINCT min_dpd, at_mob, min_dpd || 'dpd_' || at_mob || 'mob' AS label_def
    FROM label_definitions
    WHERE min_dpd IS NOT NULL AND at_mob IS NOT NULL
),
corrections AS (
    SELECT DISTINCT * EXCLUDE (raw, numbers, days),
        lower(trim(change_kind, ' ')) = 'delete' AS is_deleted
    FROM ($silver_ledger_corrections) SEMI JOIN calendar USING (snapshot_date)
    WHERE lower(trim(change_kind, ' ')) IN ('upsert', 'delete') AND loan_id IS NOT NULL
),
newest_corrections AS (
    SELECT * FROM corrections
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
corrected_months AS (
    SELECT
        loan_id, customer_id, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
        overdue_amt, balance, snapshot_date, mob, installments_missed, first_missed_date, dpd,
        change_id
    FROM (
        SELECT * FROM loan_months ANTI JOIN newest_corrections USING (loan_id, snapshot_date)
        UNION ALL BY NAME
        SELECT * FROM newest_corrections WHERE NOT is_deleted
    )
),
file_lines AS (
    SELECT
        file_id,
        line_no,
        [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id, [
                line FOR line
                    IN regexp_split_to_array(regexp_replace(csv_text, '\A\x{FEFF}', ''), '\r?\n')
                IF trim(line, ' ') <> ''
            ] AS lines
            FROM ledger_files
        )
    )
),
file_headers AS (
    SELECT
        ledger_files.file_id,
        coalesce(fields, []) AS header,
        [lower(name) FOR name IN coalesce(fields, [])] AS names,
        [
            'loan_id', 'customer_id', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
            'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date'
        ] AS declared
    FROM ledger_files
    LEFT JOIN file_lines ON file_lines.file_id = ledger_files.file_id AND line_no = 1
),
file_checks AS (
    SELECT
        *,
        [d FOR d IN declared IF NOT list_contains(names, d)] AS missing_columns,
        [d FOR d IN declared IF len([n FOR n IN names IF n = d]) > 1] AS repeated_columns,
        len(missing_columns) + len(repeated_columns) = 0 AS accepted
    FROM file_headers
),
file_records AS (
    SELECT
        file_id,
        NULLIF(fields[list_position(names, 'loan_id')], '') AS loan_id,
        NULLIF(fields[list_position(names, 'customer_id')], '') AS customer_id,
        NULLIF(fields[list_position(names, 'loan_start_date')], '') AS loan_start_date,
        NULLIF(fields[list_position(names, 'tenure')], '') AS tenure,
        NULLIF(fields[list_position(names, 'installment_num')], '') AS installment_num,
        NULLIF(fields[list_position(names, 'loan_amt')], '') AS loan_amt,
        NULLIF(fields[list_position(names, 'due_amt')], '') AS due_amt,
        NULLIF(fields[list_position(names, 'paid_amt')], '') AS paid_amt,
        NULLIF(fields[list_position(names, 'overdue_amt')], '') AS overdue_amt,
        NULLIF(fields[list_position(names, 'balance')], '') AS balance,
        NULLIF(fields[list_position(names, 'snapshot_date')], '') AS snapshot_date,
        NULLIF(fields[list_position(names, 'branch')], '') AS branch,
        NULLIF(fields[list_position(names, 'late_fee')], '') AS late_fee
    FROM file_lines JOIN file_checks USING (file_id)
    WHERE accepted AND line_no > 1
),
file_records_with_arrears AS ($silver_file_records)
