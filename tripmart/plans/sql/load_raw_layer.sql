SELECT 'trips' AS table_name, pickup_datetime::DATE AS pickup_day, count(*) AS row_count
FROM ${ingest_trips_year}
GROUP BY ALL
UNION ALL
SELECT 'zones', NULL, count(*)
FROM zone_lookup
