-- One row per valid trip of the feed that arrived within a day of its pickup.
SELECT DISTINCT trip_id, pickup_location_id, pickup_datetime
FROM ${fed_records}
WHERE failed_test IS NULL AND received_at BETWEEN pickup_datetime AND pickup_datetime + INTERVAL 24 HOURS
