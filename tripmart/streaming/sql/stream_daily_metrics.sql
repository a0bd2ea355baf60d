WITH valid AS (FROM ${fed_records} WHERE failed_test IS NULL),
fact AS ${labelled_records}
FROM ${daily_measures}
