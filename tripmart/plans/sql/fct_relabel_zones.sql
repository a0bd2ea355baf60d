WITH revised AS ${dim_zones_upsert}
SELECT trip_id, pickup_date,
       origin.zone_name AS pickup_zone_name, origin.borough AS pickup_borough,
       destination.zone_name AS dropoff_zone_name, destination.borough AS dropoff_borough,
       (origin.zone_name, origin.borough) IS DISTINCT FROM (trip.pickup_zone_name, trip.pickup_borough)
           AS pickup_changed,
       (destination.zone_name, destination.borough) IS DISTINCT FROM (trip.dropoff_zone_name, trip.dropoff_borough)
           AS dropoff_changed
FROM ${fct_trips} AS trip
LEFT JOIN revised AS origin ON origin.zone_id = pickup_location_id
LEFT JOIN revised AS destination ON destination.zone_id = dropoff_location_id
WHERE pickup_changed OR dropoff_changed
