WITH valid AS (FROM ${filed_records} WHERE failed_test IS NULL)
SELECT * EXCLUDE (trip_id)
FROM ${staged_records}
