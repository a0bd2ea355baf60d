-- The rows of `valid`, numbered within their trip; number 1 stands for it.
SELECT *,
       row_number() OVER (
           PARTITION BY trip_id
           ORDER BY fare_amount, passenger_count NULLS FIRST, trip_distance, rate_code NULLS FIRST,
                    store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, extra NULLS FIRST,
                    mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
                    imp_surcharge NULLS FIRST, total_amount, data_file_year, data_file_month
       ) AS copy_no
FROM valid
