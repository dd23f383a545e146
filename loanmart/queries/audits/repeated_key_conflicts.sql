SELECT
    loan_id,
    snapshot_date,
    count(*) AS row_count,
    count(DISTINCT (customer_id, loan_start_date, tenure, installment_num, loan_amt, due_amt,
        paid_amt, overdue_amt, balance)) AS version_count,
    [name FOR name IN [
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [loan_start_date]) > 1 THEN 'loan_start_date' END,
        CASE WHEN count(DISTINCT tenure) > 1 THEN 'tenure' END,
        CASE WHEN count(DISTINCT installment_num) > 1 THEN 'installment_num' END,
        CASE WHEN count(DISTINCT loan_amt) > 1 THEN 'loan_amt' END,
        CASE WHEN count(DISTINCT due_amt) > 1 THEN 'due_amt' END,
        CASE WHEN count(DISTINCT paid_amt) > 1 THEN 'paid_amt' END,
        CASE WHEN count(DISTINCT overdue_amt) > 1 THEN 'overdue_amt' END,
        CASE WHEN count(DISTINCT balance) > 1 THEN 'balance' END
    ] IF name IS NOT NULL] AS differing_columns,
    count(DISTINCT bad) > 1 AS flag_conflict
FROM silver
WHERE loan_id IS NOT NULL
GROUP BY loan_id, snapshot_date
HAVING count(*) > 1
