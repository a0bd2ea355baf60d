WITH cells (column_name, value, accepted) AS (
    SELECT 'vendor_id', vendor_id, ['1', '2'] FROM trip_records
    UNION ALL
    SELECT 'rate_code', rate_code, ['1', '2', '3', '4', '5', '6'] FROM trip_records
    UNION ALL
    SELECT 'payment_type', payment_type, ['1', '2', '3', '4', '5', '6'] FROM trip_records
    UNION ALL
    SELECT 'borough', borough, ['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR'] FROM zone_lookup
)
SELECT column_name, value AS bad_value, count(*) AS row_count, count(*) / max(table_rows) AS row_share
FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS table_rows FROM cells)
WHERE value IS NOT NULL AND NOT list_contains(accepted, value)
GROUP BY ALL
