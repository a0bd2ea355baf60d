-- Every filed record with the reason why staging drops it, or null if it is kept.
WITH judged AS ${filed_records},
valid AS (FROM judged WHERE failed_test IS NULL)
SELECT *, failed_test AS reason FROM judged WHERE failed_test IS NOT NULL
UNION ALL
SELECT * EXCLUDE (copy_no), if(copy_no > 1, 'duplicate', NULL) FROM ${ranked_records}
