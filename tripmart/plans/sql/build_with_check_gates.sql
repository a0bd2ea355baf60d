WITH failed AS (
    SELECT model_name, (count(*) FILTER (status = 'fail'))::INT AS failed_checks
    FROM ${check_all_models}
    GROUP BY ALL
),
ancestry (model_name, ancestors) AS (VALUES
    ('trips_enriched', ['stg_trips', 'stg_zones']),
    ('dim_zones', ['stg_zones']),
    ('fct_trips', ['stg_trips', 'stg_zones', 'trips_enriched']),
    ('agg_daily_trip_metrics', ['stg_trips', 'stg_zones', 'trips_enriched', 'fct_trips']),
    ('agg_zone_performance', ['stg_trips', 'stg_zones', 'trips_enriched', 'fct_trips'])
),
skipped AS (
    SELECT model_name
    FROM ancestry
    WHERE list_has_any(ancestors, (SELECT list(model_name) FROM failed WHERE failed_checks > 0))
)
SELECT model_name, if(failed_checks = 0, 'pass', 'fail') AS status, row_count, failed_checks
FROM ${run_all_models} JOIN failed USING (model_name) ANTI JOIN skipped USING (model_name)
UNION ALL
SELECT model_name, 'skipped', NULL, NULL FROM skipped
