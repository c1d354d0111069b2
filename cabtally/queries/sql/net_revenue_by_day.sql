WITH refunds AS (
  SELECT ($key) AS trip, sum(round(-total_amount * 100)::BIGINT) AS refund
  FROM (SELECT DISTINCT $key, total_amount FROM trips)
  WHERE total_amount < 0 AND isfinite(total_amount)
  GROUP BY 1
)
SELECT pickup_date, count(*) AS total_trips,
  sum(CASE WHEN isfinite(total_amount) THEN round(total_amount * 100)::BIGINT ELSE 0 END)::BIGINT
    AS gross_cents,
  count(refund) AS refunded_trips, coalesce(sum(refund), 0)::BIGINT AS refund_cents,
  gross_cents - refund_cents AS net_cents
FROM (SELECT *, CASE WHEN total_amount > 0 THEN ($key) END AS charged_trip FROM silver)
LEFT JOIN refunds ON trip IS NOT DISTINCT FROM charged_trip
GROUP BY 1
