-- The rows of `accepted`, with the trip fields of their map `texts` as typed columns.
SELECT * EXCLUDE (texts),
       texts['vendor_id'] AS vendor_id,
       try_cast(texts['pickup_datetime'] AS TIMESTAMP) AS pickup_datetime,
       try_cast(texts['dropoff_datetime'] AS TIMESTAMP) AS dropoff_datetime,
       try_cast(texts['passenger_count'] AS INT) AS passenger_count,
       try_cast(texts['trip_distance'] AS DECIMAL(12, 2)) AS trip_distance,
       texts['rate_code'] AS rate_code,
       texts['store_and_fwd_flag'] AS store_and_fwd_flag,
       texts['payment_type'] AS payment_type,
       try_cast(texts['fare_amount'] AS DECIMAL(12, 2)) AS fare_amount,
       try_cast(texts['extra'] AS DECIMAL(12, 2)) AS extra,
       try_cast(texts['mta_tax'] AS DECIMAL(12, 2)) AS mta_tax,
       try_cast(texts['tip_amount'] AS DECIMAL(12, 2)) AS tip_amount,
       try_cast(texts['tolls_amount'] AS DECIMAL(12, 2)) AS tolls_amount,
       try_cast(texts['imp_surcharge'] AS DECIMAL(12, 2)) AS imp_surcharge,
       try_cast(texts['total_amount'] AS DECIMAL(12, 2)) AS total_amount,
       texts['pickup_location_id'] AS pickup_location_id,
       texts['dropoff_location_id'] AS dropoff_location_id
FROM accepted
