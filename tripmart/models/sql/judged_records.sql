-- The rows of `records` with their trip id, their minutes and the first validity test that they fail.
SELECT *,
       md5(array_to_string([coalesce(part, '_null_') FOR part IN [
           vendor_id, pickup_datetime::TEXT || '+00', dropoff_datetime::TEXT || '+00',
           pickup_location_id, dropoff_location_id]], '-')) AS trip_id,
       date_sub('minute', pickup_datetime, dropoff_datetime) AS minutes,
       CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance'
            WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare'
            WHEN (total_amount > 0) IS NOT TRUE THEN 'total'
            WHEN (passenger_count > 0) IS NOT TRUE THEN 'passengers'
            WHEN (minutes BETWEEN 1 AND 299) IS NOT TRUE THEN 'duration'
            WHEN pickup_location_id || dropoff_location_id IS NULL THEN 'location'
       END AS failed_test
FROM records
