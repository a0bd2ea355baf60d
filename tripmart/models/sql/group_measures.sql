-- The measures of each `grp` of the fact rows in `grouped`. Sums are taken in whole hundredths, and
-- the tiny addend keeps a mean speed that is exactly on a half from being rounded down.
SELECT grp,
       count(*) AS total_trips,
       sum(passenger_count)::BIGINT AS total_passengers,
       sum(distance) / 100 AS total_miles,
       round(sum(distance) / count(*)) / 100 AS avg_trip_distance_miles,
       round(10 * sum(trip_duration_minutes) / count(*)) / 10 AS avg_trip_duration_minutes,
       round(10 * fsum(speed) / count(*) + 1e-10) / 10 AS avg_speed_mph,
       sum(cents) / 100 AS total_revenue,
       round(sum(cents) / count(*)) / 100 AS avg_fare_per_trip,
       round(100 * sum(cents) / sum(distance)) / 100 AS revenue_per_mile,
       sum(tip) / 100 AS total_tips,
       round(sum(tip_rate) / count(tip_rate)) / 100 AS avg_tip_pct,
       count(*) FILTER (payment_type_id = '1') AS credit_card_trips,
       count(*) FILTER (payment_type_id = '2') AS cash_trips
FROM (
    SELECT *, round(trip_distance * 100) AS distance, round(total_amount * 100) AS cents,
           round(tip_amount * 100) AS tip, round(tip_pct * 100) AS tip_rate, avg_speed_mph AS speed
    FROM grouped
)
GROUP BY grp
