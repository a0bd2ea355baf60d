-- The winners among the rows of `valid`, in the staged columns and with their trip id.
SELECT trip_id, vendor_id, COLUMNS('_location_id$'), COLUMNS('_datetime$'),
       passenger_count::BIGINT AS passenger_count, COLUMNS('trip_distance')::DOUBLE,
       rate_code AS rate_code_id, store_and_fwd_flag, payment_type AS payment_type_id,
       COLUMNS('_amount$|^extra$|^mta_tax$|^imp_surcharge$')::DOUBLE,
       minutes AS trip_duration_minutes, COLUMNS('^data_file_')
FROM ${ranked_records}
WHERE copy_no = 1
