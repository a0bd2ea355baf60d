WITH revised AS ${dim_zones_upsert},
decided AS (
    SELECT DISTINCT ON (trip_id)
           trip.* EXCLUDE (merge_action), correction_type, correction_id,
           coalesce(fare_cents, round(fare_amount * 100)) AS fare,
           coalesce(tip_cents, round(tip_amount * 100)) AS tip,
           coalesce(total_cents, round(total_amount * 100)) AS total
    FROM ${fct_merge_late_trips} AS trip
    LEFT JOIN trip_corrections AS fix
           ON correction_type IN ('amend', 'void')
          AND fix.vendor_id IS NOT DISTINCT FROM trip.vendor_id
          AND fix.pickup_datetime = trip.pickup_datetime AND fix.dropoff_datetime = trip.dropoff_datetime
          AND fix.pickup_location_id = trip.pickup_location_id AND fix.dropoff_location_id = trip.dropoff_location_id
    ORDER BY issued_at DESC, correction_id DESC
)
SELECT decided.* EXCLUDE (correction_type, fare, tip, total) REPLACE (
           fare / 100 AS fare_amount, tip / 100 AS tip_amount, total / 100 AS total_amount,
           if(payment_type_id = '1' AND fare > 0, round(tip * 10000 / fare) / 100, NULL) AS tip_pct,
           origin.zone_name AS pickup_zone_name, origin.borough AS pickup_borough,
           destination.zone_name AS dropoff_zone_name, destination.borough AS dropoff_borough
       )
FROM decided
LEFT JOIN revised AS origin ON origin.zone_id = pickup_location_id
LEFT JOIN revised AS destination ON destination.zone_id = dropoff_location_id
WHERE correction_type IS DISTINCT FROM 'void'
