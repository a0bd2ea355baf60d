-- The zone table of the fact rows in `fact`.
WITH grouped AS (SELECT *, pickup_location_id AS grp FROM fact),
favourites AS (
    SELECT DISTINCT ON (grp) grp, pickup_zone_name, pickup_borough, dropoff_borough
    FROM grouped
    GROUP BY ALL
    ORDER BY count(*) DESC, dropoff_borough NULLS FIRST
)
SELECT grp AS zone_id, pickup_zone_name AS zone_name, pickup_borough AS borough, total_trips, total_revenue,
       avg_fare_per_trip AS avg_revenue_per_trip, revenue_per_mile, avg_trip_distance_miles,
       avg_trip_duration_minutes, avg_speed_mph, avg_tip_pct, dropoff_borough AS top_dropoff_borough
FROM ${group_measures} JOIN favourites USING (grp)
ORDER BY total_revenue DESC, zone_id
