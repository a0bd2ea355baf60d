WITH baselines AS (
    SELECT pickup_date, trips,
           list(trips) OVER (PARTITION BY dayofweek(pickup_date) ORDER BY pickup_date
                             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS earlier
    FROM ${calendar_totals}
)
SELECT pickup_date, trips, list_sort(list_resize(coalesce(earlier, []), 7, 0))[4] AS usual_trips,
       CASE WHEN usual_trips = 0 THEN 'no_baseline'
            WHEN trips = 0 THEN 'missing'
            WHEN trips < 0.5 * usual_trips THEN 'low'
            WHEN trips > 1.5 * usual_trips THEN 'high'
            ELSE 'normal' END AS status
FROM baselines
WHERE trips + usual_trips > 0
