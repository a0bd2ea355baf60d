WITH trips AS (SELECT count(*) AS n, count(DISTINCT pickup_date) AS days,
                      count(DISTINCT pickup_location_id) AS origins FROM ${fct_trips}),
zones AS (SELECT count(*) AS n FROM ${stg_zones})
SELECT 'stg_trips' AS model_name, 'staging' AS layer, 'view' AS stored_as, n AS row_count, n AS trip_count FROM trips
UNION ALL SELECT 'stg_zones', 'staging', 'view', n, NULL FROM zones
UNION ALL SELECT 'trips_enriched', 'intermediate', 'view', n, n FROM trips
UNION ALL SELECT 'fct_trips', 'marts', 'table', n, n FROM trips
UNION ALL SELECT 'dim_zones', 'marts', 'table', n, NULL FROM zones
UNION ALL SELECT 'agg_daily_trip_metrics', 'marts', 'table', days, n FROM trips
UNION ALL SELECT 'agg_zone_performance', 'marts', 'table', origins, n FROM trips
