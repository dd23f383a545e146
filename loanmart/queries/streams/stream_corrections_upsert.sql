SELECT
    loan_id, snapshot_date, change_id, changed_at, is_deleted,
    CASE WHEN NOT is_deleted THEN customer_id END AS customer_id,
    CASE WHEN NOT is_deleted THEN overdue_amt END AS overdue_amt,
    CASE WHEN NOT is_deleted THEN mob END AS mob,
    CASE WHEN NOT is_deleted THEN dpd END AS dpd
FROM newest_corrections
