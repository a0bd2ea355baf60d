WITH history AS ${dim_zones_history}
SELECT pickup_year, pickup_month, borough_then, borough_now, count(*) AS trips, fsum(total_amount) AS revenue
FROM (
    SELECT *,
           (SELECT borough FROM history
            WHERE zone_id = pickup_location_id AND coalesce(valid_from, '-infinity') <= pickup_datetime
              AND pickup_datetime < coalesce(valid_to, 'infinity')) AS borough_then,
           (SELECT borough FROM history WHERE zone_id = pickup_location_id AND is_current) AS borough_now
    FROM ${fct_trips}
)
GROUP BY ALL
