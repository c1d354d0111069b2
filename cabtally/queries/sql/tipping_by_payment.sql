SELECT payment_type,
  CASE WHEN trip_distance >= 10 THEN 'long' WHEN trip_distance >= 2 THEN 'medium' ELSE 'short' END
    AS distance_band,
  code_label AS payment_label, count(*) AS total_trips,
  count(*) FILTER (tip_amount > 0) AS tipped_trips, sum(tip_amount) / sum(fare_amount) AS tip_rate,
  list_sort(list(tip_amount / fare_amount))[(count(*) + 1) // 2] AS median_tip_rate
FROM silver LEFT JOIN trip_codes ON code_field = 'payment_type' AND code_value = payment_type
WHERE fare_amount > 0 AND isfinite(fare_amount) AND tip_amount >= 0 AND isfinite(tip_amount)
GROUP BY 1, 2, 3
