-- Every line but the headers, with its trip fields as a map of texts and a verdict.
WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*') THEN
               [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1)]
           END AS fields
    FROM trip_file_lines
),
headers AS (
    SELECT file_name, [lower(field) FOR field IN fields] AS header FROM split WHERE line_no = 1
),
cells AS (
    SELECT file_name, line_no, header, len(fields) = len(header) AS has_shape, name, kind,
           nullif(fields[list_position(header, name)], '') AS text
    FROM split LEFT JOIN headers USING (file_name), ${trip_field_kinds}
)
SELECT file_name, line_no, header, map(list(name), list(text)) AS texts,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN has_shape IS NOT TRUE THEN 'bad_shape'
            WHEN bool_and(text IS NULL OR fits) THEN 'loaded'
            ELSE 'bad_value' END AS verdict
FROM ${judged_cells}
GROUP BY file_name, line_no, header, has_shape
