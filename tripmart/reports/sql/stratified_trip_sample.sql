SELECT trip_id, pickup_year, pickup_month, pickup_borough, total_amount,
       count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS sample_weight
FROM ${fct_trips}
WINDOW stratum AS (PARTITION BY pickup_year, pickup_month, pickup_borough)
QUALIFY row_number() OVER (stratum ORDER BY trip_id) <= ceil(count(*) OVER stratum / 100)
