WITH listed AS (SELECT zone_id FROM zone_lookup WHERE zone_id IS NOT NULL)
SELECT *, invalid_rows > deliveries / 5 AS alert
FROM (
    SELECT vendor_id, date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
           count(failed_test) AS invalid_rows,
           count(*) FILTER (received_at > dropoff_datetime + INTERVAL 24 HOURS) AS late_rows,
           count(*) FILTER (received_at < dropoff_datetime) AS future_rows,
           count(*) FILTER (is_unknown) AS unknown_zone_rows
    FROM (
        SELECT *, (pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (FROM listed))
                  OR (dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (FROM listed)) AS is_unknown
        FROM ${fed_records}
    )
    GROUP BY ALL
)
