WITH RECURSIVE holdings AS (
    SELECT DISTINCT loan_id, customer_id FROM loan_ledger WHERE loan_id <> '' AND customer_id <> ''
),
links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
    FROM holdings AS one JOIN holdings AS other USING (loan_id)
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM holdings
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
),
members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
)
SELECT customer_id, group_id, group_customers, group_loans
FROM members
JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers,
        count(DISTINCT loan_id) AS group_loans
    FROM members JOIN holdings USING (customer_id)
    GROUP BY group_id
) USING (group_id)
