SELECT pickup_location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM (
    SELECT pickup_location_id,
           time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${timely_pickups}
)
GROUP BY ALL
