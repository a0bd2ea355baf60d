WITH current_build AS (SELECT trip_id, total_amount, to_json(trip) AS cells FROM ${fct_trips} AS trip),
candidate AS (
    WITH valid AS (
        FROM ${filed_records}
        WHERE coalesce(failed_test, 'passengers') = 'passengers' AND minutes BETWEEN 1 AND 59
          AND pickup_location_id || dropoff_location_id IS NOT NULL
    )
    SELECT trip_id, total_amount, to_json(trip) AS cells FROM ${labelled_records} AS trip
)
SELECT trip_id,
       CASE WHEN old.cells IS NULL THEN 'added' WHEN new.cells IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(
           [name FOR name IN list_sort(json_keys(old.cells))
            IF json_extract_string(old.cells, name) IS DISTINCT FROM json_extract_string(new.cells, name)], ',')
       END AS changed_columns,
       old.total_amount AS current_total, new.total_amount AS candidate_total
FROM current_build AS old FULL JOIN candidate AS new USING (trip_id)
WHERE old.cells IS DISTINCT FROM new.cells
