WITH cells AS (
    SELECT
        columns.file_id,
        column_name,
        NULLIF(fields[list_position(names, column_name)], '') AS value,
        CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN value END AS digits,
        regexp_extract(value, '(?s)\A[\x00- ]*(\d{4}-\d\d?-\d\d?)([ T].*)?[\x00- ]*\z', 1)
            AS whole_date,
        regexp_full_match(value, '[\x00- ]*\d{4}(-(0?[1-9]|1[0-2]))?[\x00- ]*') AS is_year_or_month
    FROM (SELECT file_id, names, unnest(declared) AS column_name FROM file_checks WHERE accepted)
        AS columns
    LEFT JOIN file_lines ON file_lines.file_id = columns.file_id AND line_no > 1
)
SELECT
    file_id,
    column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(digits AS INTEGER)) THEN 'int'
        WHEN count(TRY_CAST(digits AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(value,
            '[\x00- ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)[\x00- ]*')) THEN 'double'
        WHEN count(*) FILTER (is_year_or_month OR TRY_CAST(whole_date AS DATE) IS NOT NULL)
            THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM cells
GROUP BY file_id, column_name
