SELECT zone_id, direction, pickup_year, pickup_month, zone_name, count(*) AS trips, fsum(total_amount) AS revenue,
       median(trip_duration_minutes) AS median_minutes, count(*) / max(month_trips) AS month_share
FROM (
    SELECT *, unnest(['from', 'to']) AS direction, unnest([pickup_location_id, dropoff_location_id]) AS zone_id
    FROM (SELECT *, count(*) OVER (PARTITION BY pickup_year, pickup_month) AS month_trips FROM ${fct_trips})
) JOIN ${dim_zones} USING (zone_id)
WHERE is_airport
GROUP BY ALL
