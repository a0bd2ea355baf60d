SELECT *,
       (row_number() OVER (PARTITION BY pickup_year, pickup_borough
                           ORDER BY revenue DESC, trips DESC, pickup_location_id, dropoff_location_id))::INT AS place,
       revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY pickup_year, pickup_borough))::DOUBLE AS revenue_share
FROM (
    SELECT pickup_year, pickup_borough, pickup_location_id, dropoff_location_id, pickup_zone_name, dropoff_zone_name,
           count(*) AS trips, sum(total_amount::DECIMAL(12, 2))::DECIMAL(18, 2) AS revenue
    FROM ${fct_trips}
    GROUP BY ALL
)
QUALIFY place <= 5
