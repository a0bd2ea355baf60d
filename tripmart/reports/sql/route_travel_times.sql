WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
           list_sort(list(trip_duration_minutes)) AS durations, list_sort(list(fare_amount)) AS fares,
           avg(trip_duration_minutes) FILTER (is_rush) / avg(trip_duration_minutes) FILTER (NOT is_rush)
               AS rush_slowdown
    FROM (SELECT *, isodow(pickup_date) <= 5 AND pickup_hour IN (7, 8, 9, 16, 17, 18) AS is_rush FROM ${fct_trips})
    GROUP BY ALL
)
SELECT * EXCLUDE (durations, fares),
       durations[(50 * trips + 99) // 100] AS p50_minutes, durations[(90 * trips + 99) // 100] AS p90_minutes,
       durations[(99 * trips + 99) // 100] AS p99_minutes, fares[(50 * trips + 99) // 100] AS p50_fare
FROM routes
