WITH RECURSIVE trips AS MATERIALIZED ${fct_trips},
links AS (
    SELECT a.trip_id, b.trip_id AS other_id
    FROM trips AS a JOIN trips AS b USING (pickup_location_id, dropoff_location_id, trip_distance, fare_amount)
    WHERE a.trip_id <> b.trip_id AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
      AND abs(date_sub('microsecond', a.pickup_datetime, b.pickup_datetime)) <= 10000000
      AND abs(date_sub('microsecond', a.dropoff_datetime, b.dropoff_datetime)) <= 10000000
),
reachable AS (
    FROM links
    UNION
    SELECT reachable.trip_id, links.other_id FROM reachable JOIN links ON links.trip_id = reachable.other_id
)
SELECT reachable.trip_id, first(other_id ORDER BY pickup_datetime, other_id) AS survivor_id, count(*) AS cluster_size
FROM reachable JOIN trips ON trips.trip_id = other_id
GROUP BY ALL
