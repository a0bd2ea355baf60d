SELECT * EXCLUDE (airport_fee, trip_id, minutes, failed_test)
FROM ${record_fates}
WHERE reason IS NOT NULL
