WITH fact AS MATERIALIZED ${fct_trips},
zones AS MATERIALIZED ${dim_zones},
checked (model_name, column_names, cells) AS (
    SELECT 'stg_trips', ['pickup_datetime', 'dropoff_datetime', 'trip_distance', 'fare_amount', 'total_amount',
                         'pickup_location_id', 'dropoff_location_id'], list(to_json(model)) FROM fact AS model
    UNION ALL
    SELECT 'stg_zones', ['zone_id', 'zone_name', 'borough'], list(to_json(model)) FROM zones AS model
    UNION ALL
    SELECT 'trips_enriched', ['trip_id', 'pickup_datetime', 'dropoff_datetime', 'trip_distance', 'total_amount'],
           list(to_json(model)) FROM fact AS model
    UNION ALL
    SELECT 'fct_trips', ['trip_id', 'pickup_date', 'trip_distance', 'total_amount', 'pickup_location_id',
                         'dropoff_location_id'], list(to_json(model)) FROM fact AS model
    UNION ALL
    SELECT 'dim_zones', ['zone_id', 'borough', 'is_airport'], list(to_json(model)) FROM zones AS model
    UNION ALL
    SELECT 'agg_daily_trip_metrics', ['pickup_date', 'total_trips', 'total_revenue'], list(to_json(model))
    FROM ${daily_measures} AS model
    UNION ALL
    SELECT 'agg_zone_performance', ['zone_id'], list(to_json(model)) FROM ${agg_zone_performance} AS model
),
columns AS (
    SELECT model_name, column_name, column_name = column_names[1] AS is_first,
           [json_extract_string(cell, column_name) FOR cell IN coalesce(cells, [])] AS texts
    FROM (SELECT *, unnest(column_names) AS column_name FROM checked)
),
counted (model_name, check_name, column_name, failures) AS (
    SELECT model_name, 'not_null', column_name, len([1 FOR text IN texts IF text IS NULL]) FROM columns
    UNION ALL
    SELECT model_name, 'unique', column_name,
           coalesce(len([n FOR n IN map_values(list_histogram(texts)) IF n > 1]), 0)
    FROM columns
    WHERE is_first AND model_name <> 'stg_trips'
    UNION ALL
    SELECT 'dim_zones', 'accepted_values', 'borough', count(DISTINCT borough)
    FROM zones
    WHERE borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR')
    UNION ALL
    SELECT 'fct_trips', 'non_negative', 'amounts', count(*) FROM ${check_non_negative_amounts}
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM counted
