WITH records AS (
    SELECT * EXCLUDE (airport_fee), 1 AS channel_no FROM trip_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, line_no), 2 AS channel_no FROM ${ingest_trip_files}
    UNION ALL BY NAME
    SELECT * EXCLUDE (feed_id, received_at), 3 AS channel_no FROM (SELECT DISTINCT * FROM trip_feed)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, received_at, status), 4 AS channel_no
    FROM ${stream_ingest_messages}
    WHERE status = 'loaded'
),
valid AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS valid_rows
    FROM ${judged_records}
    WHERE failed_test IS NULL
    QUALIFY rank() OVER (PARTITION BY trip_id ORDER BY fare_amount, channel_no) = 1
),
origins AS (
    SELECT DISTINCT trip_id, ['records', 'files', 'feed', 'messages'][channel_no] AS channel, valid_rows FROM valid
)
FROM ${labelled_records} JOIN origins USING (trip_id)
