WITH valid AS (FROM ${filed_records} WHERE failed_test IS NULL AND data_file_year = 2023),
fact AS ${labelled_records}
FROM ${daily_measures}
