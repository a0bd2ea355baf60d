WITH dimension AS ${dim_zones}
SELECT *, trips / sum(trips) OVER (PARTITION BY from_borough, from_airport) AS origin_share
FROM (
    SELECT origin.borough AS from_borough, origin.is_airport AS from_airport,
           destination.borough AS to_borough, destination.is_airport AS to_airport,
           count(*) AS trips, sum(passenger_count)::BIGINT AS passengers, fsum(total_amount) AS revenue
    FROM ${fct_trips}
    LEFT JOIN dimension AS origin ON origin.zone_id = pickup_location_id
    LEFT JOIN dimension AS destination ON destination.zone_id = dropoff_location_id
    GROUP BY ALL
)
