SELECT grouping(pickup_year, pickup_borough, payment_type_name, rate_code_name)::INT AS rolled_up,
       pickup_year, pickup_borough, payment_type_name, rate_code_name,
       count(*) AS trips, fsum(total_amount) AS revenue, fsum(trip_distance) AS miles,
       revenue / miles AS revenue_per_mile, count(DISTINCT pickup_location_id) AS pickup_zones
FROM ${fct_trips}
GROUP BY CUBE (pickup_year, pickup_borough, payment_type_name, rate_code_name)
HAVING trips > 0
