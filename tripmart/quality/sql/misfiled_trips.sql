SELECT *, sum(trips) OVER (PARTITION BY pickup_month ORDER BY months_late)
          / sum(trips) OVER (PARTITION BY pickup_month) AS complete_share
FROM (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           date_diff('month', pickup_datetime::DATE, make_date(data_file_year, data_file_month, 1))::INT AS months_late,
           count(*) AS trips, fsum(total_amount) AS revenue
    FROM ${stg_trips}
    GROUP BY ALL
)
