WITH valid AS (FROM ${fed_records} WHERE failed_test IS NULL)
SELECT * EXCLUDE (trip_id)
FROM ${staged_records}
