WITH gaps AS (
  SELECT vendorid, payment_type, round(total_amount * 100)::BIGINT - list_sum([
      CASE WHEN isfinite(x) THEN round(x * 100)::BIGINT ELSE 0 END
      FOR x IN [fare_amount, extra, transit_tax, tip_amount, tolls_amount, improvement_surcharge,
                congestion_surcharge, airport_fee]]) AS gap
  FROM trips
  WHERE isfinite(total_amount)
)
SELECT vendorid, payment_type, count(*) AS checked_rows,
  count(*) FILTER (gap <> 0) AS mismatched_rows, sum(gap)::BIGINT AS net_gap_cents,
  max(abs(gap))::BIGINT AS max_gap_cents
FROM gaps
GROUP BY 1, 2
