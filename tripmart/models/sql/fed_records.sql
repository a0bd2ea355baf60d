-- Each delivery of the feed once.
WITH records AS (SELECT DISTINCT * FROM trip_feed)
FROM ${judged_records}
