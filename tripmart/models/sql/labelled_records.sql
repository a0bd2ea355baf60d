-- The fact rows of the rows of `valid`.
WITH zones AS ${stg_zones}
SELECT trip.* EXCLUDE (store_and_fwd_flag, data_file_year, data_file_month),
       origin.zone_name AS pickup_zone_name, origin.borough AS pickup_borough,
       destination.zone_name AS dropoff_zone_name, destination.borough AS dropoff_borough,
       -- The labels of the payment and tariff codes.
       MAP {'1': 'Credit card', '2': 'Cash', '3': 'No charge', '4': 'Dispute', '5': 'Unknown',
            '6': 'Voided trip'}[payment_type_id] AS payment_type_name,
       MAP {'1': 'Standard rate', '2': 'JFK', '3': 'Newark', '4': 'Nassau or Westchester',
            '5': 'Negotiated fare', '6': 'Group ride'}[rate_code_id] AS rate_code_name,
       trip_distance * 60 / trip_duration_minutes AS avg_speed_mph,
       if(payment_type_id = '1', round(round(tip_amount * 100) * 10000 / round(fare_amount * 100)) / 100, NULL)
           AS tip_pct,
       pickup_datetime::DATE AS pickup_date, year(pickup_date)::INT AS pickup_year,
       month(pickup_date)::INT AS pickup_month, hour(pickup_datetime)::INT AS pickup_hour,
       dayofweek(pickup_date)::INT + 1 AS pickup_day_of_week
FROM ${staged_records} AS trip
LEFT JOIN zones AS origin ON origin.zone_id = pickup_location_id
LEFT JOIN zones AS destination ON destination.zone_id = dropoff_location_id
