WITH busy AS (
    SELECT pickup_borough, pickup_day_of_week, pickup_hour, count(*) AS trips, median(avg_speed_mph) AS speed
    FROM ${fct_trips}
    GROUP BY ALL
),
slots AS (
    SELECT pickup_borough, pickup_day_of_week, pickup_hour, max(trips) AS trips, max(speed) AS median_speed_mph
    FROM (
        FROM busy
        UNION
        SELECT pickup_borough, (slot // 24 + 1)::INT, (slot % 24)::INT, 0, NULL FROM busy, range(168) AS week (slot)
    )
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS borough_share,
       row_number() OVER (PARTITION BY pickup_borough ORDER BY trips DESC, pickup_day_of_week, pickup_hour) = 1
           AS is_peak
FROM slots
