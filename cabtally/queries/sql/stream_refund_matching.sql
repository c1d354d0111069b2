SELECT DISTINCT c.record_id AS charge_record_id, r.record_id AS refund_record_id, vendorid,
  c.total_amount AS charge_amount,
  (epoch_us(r.received_at) - epoch_us(c.received_at)) / 1e6 AS lag_seconds
FROM trip_feed c JOIN trip_feed r USING ($key)
WHERE c.total_amount > 0 AND isfinite(c.total_amount) AND r.total_amount = -c.total_amount
  AND abs(lag_seconds) <= 72 * 3600
