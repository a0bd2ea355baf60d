SELECT vendor_id, data_file_year, data_file_month,
       count(*) AS records,
       count(failed_test) AS invalid_rows,
       count(*) - count(*) FILTER (trip_distance > 0) AS bad_distance_rows,
       count(*) - count(*) FILTER (fare_amount > 0) AS bad_fare_rows,
       count(*) - count(*) FILTER (total_amount > 0) AS bad_total_rows,
       count(*) - count(*) FILTER (passenger_count > 0) AS bad_passengers_rows,
       count(*) - count(*) FILTER (minutes BETWEEN 1 AND 299) AS bad_duration_rows,
       count(*) - count(pickup_location_id || dropoff_location_id) AS bad_location_rows,
       count(*) - count(reason) AS kept_rows,
       count(*) FILTER (
           reason IS NULL AND date_trunc('month', pickup_datetime) <> make_date(data_file_year, data_file_month, 1)
       ) AS misfiled_rows,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       kept_rows / count(*) AS kept_share
FROM ${record_fates}
GROUP BY vendor_id, data_file_year, data_file_month
