WITH amounts AS (SELECT DISTINCT $key, total_amount FROM trips WHERE isfinite(total_amount))
SELECT $key, -r.total_amount AS refund_amount,
  min(c.total_amount) FILTER (c.total_amount >= -r.total_amount) AS charge_amount,
  CASE WHEN charge_amount IS NULL THEN 'unmatched' WHEN charge_amount = refund_amount THEN 'full'
    ELSE 'partial' END AS match_kind
FROM amounts r LEFT JOIN amounts c USING ($key)
WHERE r.total_amount < 0
GROUP BY $key, r.total_amount
