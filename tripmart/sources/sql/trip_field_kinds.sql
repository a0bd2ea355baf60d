-- The name and the kind of each of the 17 trip fields.
SELECT unnest(names) AS name, kind
FROM (VALUES
    ('text', ['vendor_id', 'rate_code', 'store_and_fwd_flag', 'payment_type', 'pickup_location_id',
              'dropoff_location_id']),
    ('time', ['pickup_datetime', 'dropoff_datetime']),
    ('integer', ['passenger_count']),
    ('decimal', ['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                 'imp_surcharge', 'total_amount'])
) AS kinds (kind, names)
