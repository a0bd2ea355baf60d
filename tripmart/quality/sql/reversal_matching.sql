SELECT *, greatest(reversal_rows - charge_rows, 0) AS unmatched_reversals
FROM (
    SELECT vendor_id, COLUMNS('_datetime$'), COLUMNS('_location_id$'), abs(total_amount) AS amount,
           count(*) FILTER (total_amount < 0) AS reversal_rows, count(*) FILTER (total_amount > 0) AS charge_rows,
           bool_or(reason IS NULL) AS still_counted
    FROM ${record_fates}
    GROUP BY ALL
)
WHERE reversal_rows > 0
