SELECT data_file_year, pickup_datetime::DATE AS pickup_day, count(*) AS row_count,
       sum(total_amount)::DECIMAL(18, 2) AS amount
FROM trip_records
WHERE data_file_year IN (2022, 2023)
GROUP BY ALL
