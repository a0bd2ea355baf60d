WITH records AS (FROM trip_records)
FROM ${judged_records}
