SELECT trip_id, pickup_location_id, dropoff_location_id, rate_code_id, fare_amount,
       quantile_disc(fare_amount, 0.25) OVER peers AS q1_fare, quantile_disc(fare_amount, 0.75) OVER peers AS q3_fare,
       count(*) OVER peers AS group_trips
FROM ${fct_trips}
WINDOW peers AS (PARTITION BY pickup_location_id, dropoff_location_id, rate_code_id)
QUALIFY group_trips >= 5 AND round(100 * (fare_amount - q3_fare - 3 * (q3_fare - q1_fare))) > 0
