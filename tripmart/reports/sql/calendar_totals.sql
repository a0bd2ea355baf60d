-- Trips and revenue of every day from the first pickup to the last.
WITH days AS (
    SELECT pickup_date, count(*) AS trips, sum(round(total_amount * 100)) AS cents FROM ${fct_trips} GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date FROM days
)
SELECT pickup_date, coalesce(trips, 0) AS trips, coalesce(cents, 0) AS cents
FROM calendar LEFT JOIN days USING (pickup_date)
