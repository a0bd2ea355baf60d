WITH deliveries AS ${fed_records}
SELECT reversal.feed_id AS reversal_id, charge.feed_id AS charge_id, -reversal.total_amount AS amount,
       reversal.received_at AS reversal_received_at, charge.received_at AS charge_received_at
FROM deliveries AS reversal
LEFT JOIN deliveries AS charge
       ON charge.trip_id = reversal.trip_id AND charge.total_amount = -reversal.total_amount
      AND abs(date_sub('microsecond', charge.received_at, reversal.received_at)) <= 48 * 3600e6
WHERE reversal.total_amount < 0
