-- Each delivery is labelled as if it were a trip of its own.
WITH deliveries AS (FROM ${fed_records} WHERE failed_test IS NULL),
valid AS (SELECT * REPLACE (feed_id AS trip_id) FROM deliveries)
SELECT feed_id, received_at, deliveries.trip_id, deliveries.pickup_datetime, pickup_zone_name, pickup_borough,
       dropoff_zone_name, dropoff_borough, payment_type_name, rate_code_name, trip_duration_minutes, avg_speed_mph,
       tip_pct, labelled.total_amount
FROM deliveries JOIN ${labelled_records} AS labelled ON labelled.trip_id = feed_id
