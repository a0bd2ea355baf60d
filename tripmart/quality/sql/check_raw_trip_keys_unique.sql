SELECT vendor_id, COLUMNS('_datetime$'), COLUMNS('_location_id$'), trip_id, count(*) AS copies,
       count(DISTINCT (passenger_count, trip_distance, rate_code, store_and_fwd_flag, payment_type, fare_amount,
                       extra, mta_tax, tip_amount, tolls_amount, imp_surcharge, total_amount)) AS versions,
       min(fare_amount) AS lowest_fare, max(fare_amount) AS highest_fare
FROM ${filed_records}
GROUP BY ALL
HAVING copies > 1
