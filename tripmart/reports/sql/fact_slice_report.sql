SELECT pickup_location_id, pickup_zone_name, count(*) AS trips, count(DISTINCT pickup_date) AS active_days,
       fsum(total_amount) AS revenue, favg(tip_pct) AS avg_tip_pct
FROM ${fct_trips}
WHERE pickup_date BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'
  AND pickup_borough = 'Queens' AND payment_type_name = 'Credit card'
GROUP BY ALL
