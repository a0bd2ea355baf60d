WITH latest AS (
    SELECT DISTINCT ON (trip_id)
           trip_id, pickup_date, payment_type_id, correction_type, correction_id,
           coalesce(fare_cents, round(fare_amount * 100)) AS fare,
           coalesce(tip_cents, round(tip_amount * 100)) AS tip,
           coalesce(total_cents, round(total_amount * 100)) AS total
    FROM ${fct_trips} AS trip
    LEFT JOIN trip_corrections AS fix
           ON correction_type IN ('amend', 'void')
          AND fix.vendor_id IS NOT DISTINCT FROM trip.vendor_id
          AND fix.pickup_datetime = trip.pickup_datetime AND fix.dropoff_datetime = trip.dropoff_datetime
          AND fix.pickup_location_id = trip.pickup_location_id AND fix.dropoff_location_id = trip.dropoff_location_id
    ORDER BY issued_at DESC, correction_id DESC
)
SELECT trip_id, pickup_date, fare / 100 AS fare_amount, tip / 100 AS tip_amount, total / 100 AS total_amount,
       if(payment_type_id = '1' AND fare > 0, round(tip * 10000 / fare) / 100, NULL) AS tip_pct, correction_id
FROM latest
WHERE correction_type IS DISTINCT FROM 'void'
