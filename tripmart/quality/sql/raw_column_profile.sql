WITH cells AS (
    SELECT data_file_year, name, kind, json_extract_string(record, name) AS text,
           if(kind IN ('integer', 'decimal'), try_cast(text AS DOUBLE), NULL) AS number,
           if(kind = 'time', try_cast(text AS TIMESTAMP), NULL) AS moment
    FROM (SELECT data_file_year, to_json(trip_records) AS record FROM trip_records), ${trip_field_kinds}
)
SELECT data_file_year, name AS column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, min(number) AS min_number, max(number) AS max_number,
       if(kind IN ('integer', 'decimal'), count(*) FILTER (number <= 0), NULL) AS non_positive_count,
       min(moment) AS min_time, max(moment) AS max_time
FROM cells
GROUP BY data_file_year, name, kind
