WITH trips AS MATERIALIZED ${fct_trips},
waits AS (
    SELECT arrival.dropoff_location_id AS location_id, hour(arrival.dropoff_datetime)::INT AS dropoff_hour,
           date_sub('microsecond', arrival.dropoff_datetime, departure.pickup_datetime) / 1e6 AS seconds
    FROM trips AS arrival
    ASOF LEFT JOIN trips AS departure
      ON departure.pickup_location_id = arrival.dropoff_location_id
     AND arrival.dropoff_datetime <= departure.pickup_datetime
)
SELECT location_id, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (seconds <= 7200) AS served,
       avg(seconds) FILTER (seconds <= 7200) AS mean_wait_seconds
FROM waits
GROUP BY ALL
