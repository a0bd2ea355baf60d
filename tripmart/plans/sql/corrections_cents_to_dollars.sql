SELECT correction_id, fare_cents / 100 AS fare_dollars, tip_cents / 100 AS tip_dollars,
       total_cents / 100 AS total_dollars, round(total_cents / 100) AS total_whole_dollars
FROM trip_corrections
