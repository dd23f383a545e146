WITH memberships AS (
    SELECT
        snapshot_date,
        unnest([
            {trait: 'loan_amt', band: 1, member: loan_amt < 5000},
            {trait: 'loan_amt', band: 2, member: loan_amt >= 5000 AND loan_amt < 20000},
            {trait: 'loan_amt', band: 3, member: loan_amt >= 20000},
            {trait: 'tenure', band: 1, member: tenure < 10},
            {trait: 'tenure', band: 2, member: tenure = 10},
            {trait: 'tenure', band: 3, member: tenure IN (11, 12)},
            {trait: 'tenure', band: 4, member: tenure > 12}
        ], recursive := true)
    FROM silver
    WHERE mob = 6
),
monthly AS (
    SELECT
        snapshot_date, trait, band, count(*) AS label_count,
        greatest(avg(CAST(member AS INTEGER)), 0.0001) AS share
    FROM memberships
    GROUP BY snapshot_date, trait, band
),
baseline AS (
    SELECT trait, band, greatest(avg(CAST(member AS INTEGER)), 0.0001) AS baseline_share
    FROM memberships
    WHERE snapshot_date < DATE '2023-07-01'
    GROUP BY trait, band
)
SELECT
    snapshot_date, trait, label_count,
    sum((share - baseline_share) * ln(share / baseline_share)) AS stability_index
FROM monthly LEFT JOIN baseline USING (trait, band)
GROUP BY snapshot_date, trait, label_count
