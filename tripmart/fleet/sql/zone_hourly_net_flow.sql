SELECT *, arrivals - departures AS net_flow,
       (sum(arrivals - departures) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS day_balance
FROM (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
    FROM (
        SELECT unnest([pickup_location_id, dropoff_location_id]) AS location_id,
               unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([true, false]) AS departs
        FROM ${fct_trips}
    )
    GROUP BY ALL
)
