WITH accepted AS (
    SELECT file_name, line_no, texts FROM ${judged_file_lines} WHERE verdict = 'loaded'
)
SELECT *,
       try_cast(regexp_extract(file_name, '(\d{4})-(0[1-9]|1[0-2])', 1) AS INT) AS data_file_year,
       try_cast(regexp_extract(file_name, '(\d{4})-(0[1-9]|1[0-2])', 2) AS INT) AS data_file_month
FROM ${typed_trip_fields}
