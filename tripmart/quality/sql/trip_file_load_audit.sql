WITH files AS (
    SELECT file_name, coalesce(header, []) AS found,
           (SELECT list(name) FROM ${trip_field_kinds}) AS expected,
           count(*) FILTER (verdict <> 'header') AS data_lines,
           count(*) FILTER (verdict = 'loaded') AS loaded_lines,
           count(*) FILTER (verdict = 'bad_shape') AS bad_shape_lines,
           count(*) FILTER (verdict = 'bad_value') AS bad_value_lines
    FROM ${judged_file_lines}
    GROUP BY file_name, header
)
SELECT * EXCLUDE (found, expected),
       array_to_string(list_sort([name FOR name IN expected IF NOT list_contains(found, name)]), ',')
           AS missing_columns,
       array_to_string(list_sort([name FOR name IN list_distinct(found) IF NOT list_contains(expected, name)]), ',')
           AS extra_columns
FROM files
