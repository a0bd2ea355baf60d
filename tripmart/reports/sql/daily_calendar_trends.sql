SELECT pickup_date, trips, cents / 100 AS revenue,
       CASE WHEN count(*) OVER last_week = 7 THEN avg(trips) OVER last_week END AS trips_7d_avg,
       sum(cents) OVER (PARTITION BY year(pickup_date) ORDER BY pickup_date) / 100 AS revenue_ytd,
       lag(trips, 364) OVER (ORDER BY pickup_date) AS trips_year_before
FROM ${calendar_totals}
WINDOW last_week AS (ORDER BY pickup_date ROWS 6 PRECEDING)
