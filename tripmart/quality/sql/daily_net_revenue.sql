WITH fates AS ${record_fates},
kept AS (
    SELECT *, EXISTS (FROM fates WHERE trip_id = trip.trip_id AND total_amount = -trip.total_amount) AS is_reversed
    FROM fates AS trip
    WHERE reason IS NULL
)
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, count(*) FILTER (is_reversed) AS reversed_trips,
       sum(total_amount)::DECIMAL(18, 2) AS gross_revenue,
       sum(if(is_reversed, total_amount, 0))::DECIMAL(18, 2) AS reversed_revenue,
       sum(if(is_reversed, 0, total_amount))::DECIMAL(18, 2) AS net_revenue
FROM kept
GROUP BY ALL
