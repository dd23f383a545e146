SELECT
    file_checks.file_id,
    accepted,
    missing_columns,
    repeated_columns,
    [name FOR name IN header IF name <> '' AND NOT list_contains(declared, lower(name))]
        AS extra_columns,
    count(line_no) AS record_count,
    count(*) FILTER (len(fields) <> len(header)) AS ragged_count
FROM file_checks
LEFT JOIN file_lines ON file_lines.file_id = file_checks.file_id AND line_no > 1
GROUP BY ALL
