WITH breaks AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
                                + INTERVAL 600 SECONDS AS is_break
    FROM ${timely_pickups}
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM breaks
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips
FROM numbered
GROUP BY pickup_location_id, spell
