WITH stored AS ${fct_trips},
batch AS (
    WITH valid AS (FROM ${fed_records} WHERE failed_test IS NULL)
    FROM ${labelled_records}
),
contenders AS (
    SELECT *, 'unchanged' AS merge_action FROM stored
    UNION ALL BY NAME
    SELECT *, if(trip_id IN (SELECT trip_id FROM stored), 'updated', 'inserted') AS merge_action FROM batch
)
SELECT DISTINCT ON (trip_id) *
FROM contenders
ORDER BY fare_amount, merge_action <> 'unchanged'
