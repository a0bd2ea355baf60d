WITH readings AS (
    SELECT make_date(pickup_year, pickup_month, 1) AS month_start,
           unnest(['trip_distance', 'trip_duration_minutes', 'total_amount']) AS metric,
           unnest([trip_distance, trip_duration_minutes, total_amount]) AS value
    FROM ${fct_trips}
),
both_months AS (
    SELECT *, true AS is_now FROM readings
    UNION ALL
    SELECT (month_start + INTERVAL 1 MONTH)::DATE, metric, value, false FROM readings
),
gaps AS (
    SELECT *, abs(count(*) FILTER (is_now) OVER up_to / count(*) FILTER (is_now) OVER whole
                  - count(*) FILTER (NOT is_now) OVER up_to / count(*) FILTER (NOT is_now) OVER whole) AS gap
    FROM both_months
    WINDOW whole AS (PARTITION BY metric, month_start), up_to AS (PARTITION BY metric, month_start ORDER BY value)
)
SELECT metric, month_start, count(*) FILTER (is_now) AS trips, count(*) FILTER (NOT is_now) AS trips_before,
       max(gap) AS largest_gap, favg(value) FILTER (is_now) / favg(value) FILTER (NOT is_now) AS mean_ratio
FROM gaps
GROUP BY ALL
HAVING trips > 0 AND trips_before > 0
