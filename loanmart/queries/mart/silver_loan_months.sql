SELECT * EXCLUDE (bad, bucket) FROM loan_months
