WITH listed AS (SELECT zone_id FROM ${dim_zones} WHERE zone_id IS NOT NULL),
orphans AS (
    SELECT count(*) FILTER (pickup_location_id NOT IN (FROM listed)) AS pickups,
           count(*) FILTER (dropoff_location_id NOT IN (FROM listed)) AS dropoffs
    FROM ${fct_trips}
),
judged AS (
    SELECT model_name, row_count,
           if(model_name = 'fct_trips', sign(pickups) + sign(dropoffs), 0)::INT AS failed_checks,
           if(model_name = 'fct_trips', pickups + dropoffs, 0) AS orphan_rows,
           starts_with(model_name, 'agg_') AND pickups + dropoffs > 0 AS is_skipped
    FROM ${run_all_models}, orphans
)
SELECT model_name, if(failed_checks = 0, 'pass', 'fail') AS status, row_count, failed_checks, orphan_rows
FROM judged
WHERE NOT is_skipped
UNION ALL
SELECT model_name, 'skipped', NULL, NULL, NULL FROM judged WHERE is_skipped
