SELECT *, (row_number() OVER (PARTITION BY board ORDER BY score DESC, total_trips DESC, zone_id))::INT AS place
FROM (
    SELECT zone_id, zone_name, borough, total_trips, unnest(['revenue', 'tips', 'speed']) AS board,
           unnest([total_revenue, avg_tip_pct, avg_speed_mph]) AS score
    FROM ${agg_zone_performance}
)
WHERE total_trips >= 20 AND score IS NOT NULL
QUALIFY place <= 10
