WITH cells AS (
    SELECT unnest([
        {column_name: 'loan_id', text: raw.loan_id, value: loan_id},
        {column_name: 'customer_id', text: raw.customer_id, value: customer_id},
        {column_name: 'loan_start_date', text: raw.loan_start_date,
            value: loan_start_date::VARCHAR},
        {column_name: 'tenure', text: raw.tenure, value: tenure::VARCHAR},
        {column_name: 'installment_num', text: raw.installment_num,
            value: installment_num::VARCHAR},
        {column_name: 'loan_amt', text: raw.loan_amt, value: loan_amt::VARCHAR},
        {column_name: 'due_amt', text: raw.due_amt, value: due_amt::VARCHAR},
        {column_name: 'paid_amt', text: raw.paid_amt, value: paid_amt::VARCHAR},
        {column_name: 'overdue_amt', text: raw.overdue_amt, value: overdue_amt::VARCHAR},
        {column_name: 'balance', text: raw.balance, value: balance::VARCHAR},
        {column_name: 'snapshot_date', text: raw.snapshot_date, value: snapshot_date::VARCHAR}
    ], recursive := true)
    FROM typed_ledger
),
declared AS (
    SELECT unnest(['loan_id', 'customer_id', 'loan_start_date', 'snapshot_date']) AS column_name,
        false AS is_number
    UNION ALL
    SELECT unnest(['tenure', 'installment_num', 'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt',
        'balance']),
        true
)
SELECT
    declared.column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) FILTER (coalesce(text, '') = '') AS missing_count,
    count(*) FILTER (text <> '' AND value IS NULL) AS unreadable_count,
    count(*) FILTER (is_number AND value = 'nan') AS nan_count,
    CASE WHEN is_number THEN missing_count + unreadable_count + nan_count ELSE 0 END
        AS zero_filled_count,
    count(DISTINCT NULLIF(text, '')) AS distinct_count
FROM declared LEFT JOIN cells ON cells.column_name = declared.column_name
GROUP BY declared.column_name, is_number
