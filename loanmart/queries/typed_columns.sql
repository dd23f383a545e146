-- The declared columns under their types. The source row stays at hand as the struct `raw`.
SELECT * REPLACE (
    NULLIF(loan_id, '') AS loan_id,
    NULLIF(customer_id, '') AS customer_id,
    days[1] AS loan_start_date,
    TRY_CAST(trunc(CAST(numbers[1] AS DOUBLE)) AS INTEGER) AS tenure,
    TRY_CAST(trunc(CAST(numbers[2] AS DOUBLE)) AS INTEGER) AS installment_num,
    CAST(numbers[3] AS FLOAT) AS loan_amt,
    CAST(numbers[4] AS FLOAT) AS due_amt,
    CAST(numbers[5] AS FLOAT) AS paid_amt,
    CAST(numbers[6] AS FLOAT) AS overdue_amt,
    CAST(numbers[7] AS FLOAT) AS balance,
    days[2] AS snapshot_date
)
FROM (
    SELECT
        *,
        source_row AS raw,
        [
            NULLIF(regexp_extract(text,
                '\A[\x00- ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)[\x00- ]*\z',
                1), '')
            FOR text IN [tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance]
        ] AS numbers,
        [
            TRY_CAST(day || repeat('-1', 3 - len(string_split(day, '-'))) AS DATE)
            FOR day IN [
                NULLIF(regexp_extract(text, '[\d-]+'), '') || CASE WHEN regexp_full_match(text,
                    '(?s)[\x00- ]*\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?[\x00- ]*') THEN '' END
                FOR text IN [loan_start_date, snapshot_date]
            ]
        ] AS days
    FROM $source AS source_row
)
