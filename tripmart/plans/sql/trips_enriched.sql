WITH valid AS (FROM ${filed_records} WHERE failed_test IS NULL)
FROM ${labelled_records}
