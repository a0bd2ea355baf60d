SELECT trip_id, total_amount, fare_amount, tip_amount
FROM ${fct_trips}
WHERE least(total_amount, fare_amount, tip_amount) < 0
