SELECT *, date_sub('second', latest_pickup, checked_at) AS age_seconds,
       CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT checked_at, (SELECT max(pickup_datetime) FROM trip_records) AS latest_pickup
    FROM generate_series(TIMESTAMP '2024-01-01 12:00:00', TIMESTAMP '2024-01-03 12:00:00', INTERVAL 1 DAY)
         AS checks (checked_at)
)
