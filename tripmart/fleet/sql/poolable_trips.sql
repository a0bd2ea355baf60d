WITH fact AS MATERIALIZED ${fct_trips},
partnered AS (
    SELECT a.trip_id, count(*) AS partners
    FROM fact AS a JOIN fact AS b USING (pickup_location_id, dropoff_location_id)
    WHERE a.trip_id <> b.trip_id AND a.passenger_count + b.passenger_count <= 4
      AND abs(date_sub('microsecond', a.pickup_datetime, b.pickup_datetime)) <= 300000000
    GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, (sum(partners) // 2)::BIGINT AS pairs,
       count(partners) AS poolable_trips, fsum(trip_distance) FILTER (partners > 0) AS poolable_miles
FROM fact LEFT JOIN partnered USING (trip_id)
GROUP BY ALL
HAVING pairs > 0
