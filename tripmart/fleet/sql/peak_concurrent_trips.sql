WITH pieces AS MATERIALIZED (
    SELECT service_date, greatest(pickup_datetime, service_date) AS since,
           least(dropoff_datetime, service_date + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest([pickup_date, pickup_date + 1]) AS service_date FROM ${fct_trips})
    WHERE since < until
),
levels AS (
    SELECT service_date, moment, count(*) AS under_way
    FROM (SELECT DISTINCT service_date, since AS moment FROM pieces) JOIN pieces USING (service_date)
    WHERE since <= moment AND moment < until
    GROUP BY ALL
),
hours AS (
    SELECT service_date, sum(date_sub('microsecond', since, until)) / 3600e6 AS busy_hours FROM pieces GROUP BY ALL
)
SELECT DISTINCT ON (service_date) service_date, under_way AS peak_trips, moment AS peak_at, busy_hours
FROM levels JOIN hours USING (service_date)
ORDER BY under_way DESC, moment
