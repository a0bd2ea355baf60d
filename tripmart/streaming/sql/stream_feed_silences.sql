WITH gaps AS (
    SELECT vendor_id, received_at, lead(received_at) OVER (PARTITION BY vendor_id ORDER BY received_at) AS next_at,
           max(received_at) OVER () AS feed_end
    FROM trip_feed
)
SELECT vendor_id, received_at AS silent_from, coalesce(next_at, feed_end) AS silent_until, next_at IS NULL AS ongoing,
       if(silent_until > silent_from + INTERVAL 48 HOURS, 'error', 'warn') AS status
FROM gaps
WHERE vendor_id IS NOT NULL AND silent_until > silent_from + INTERVAL 24 HOURS
