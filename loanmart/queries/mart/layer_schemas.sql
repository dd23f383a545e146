WITH columns(layers, data_type, names) AS (
    VALUES
        (['bronze', 'silver', 'gold'], 'string', ['loan_id', 'customer_id']),
        (['bronze', 'silver', 'gold'], 'date', ['snapshot_date']),
        (['bronze', 'silver'], 'string', ['remark']),
        (['bronze', 'silver'], 'timestamp_ntz', ['received_at']),
        (['bronze'], 'string', ['loan_start_date', 'tenure', 'installment_num']),
        (['bronze'], 'string', ['loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance']),
        (['silver'], 'float', ['loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance']),
        (['silver'], 'int', ['tenure', 'installment_num', 'mob', 'installments_missed', 'dpd']),
        (['silver'], 'date', ['loan_start_date', 'first_missed_date']),
        (['gold'], 'int', ['label']),
        (['gold'], 'string', ['label_def'])
)
SELECT layer, unnest(names) AS column_name, data_type
FROM (SELECT unnest(layers) AS layer, data_type, names FROM columns)
