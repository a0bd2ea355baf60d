SELECT zone_role, location_id, count(*) AS trips, fsum(total_amount) AS revenue,
       min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM (
    SELECT unnest(['pickup', 'dropoff']) AS zone_role,
           unnest([pickup_location_id, dropoff_location_id]) AS location_id, pickup_date, total_amount
    FROM ${fct_trips}
) ANTI JOIN zone_lookup ON zone_id = location_id
GROUP BY ALL
