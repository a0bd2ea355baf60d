SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS borough_share,
       sum(trips) OVER (PARTITION BY pickup_borough ORDER BY band_start)
       / sum(trips) OVER (PARTITION BY pickup_borough) AS cumulative_share
FROM (
    SELECT pickup_borough,
           CASE WHEN tip_pct < 0 THEN -5 WHEN tip_pct >= 50 THEN 50 ELSE floor(tip_pct / 5) * 5 END::INT AS band_start,
           count(*) AS trips, count(*) FILTER (tip_amount = 0) AS untipped
    FROM ${fct_trips}
    WHERE tip_pct IS NOT NULL
    GROUP BY ALL
)
