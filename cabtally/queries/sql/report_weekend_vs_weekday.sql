SELECT 'avg_fare' AS metric, avg(fare_amount) FILTER (NOT is_weekend) AS weekday,
  avg(fare_amount) FILTER (is_weekend) AS weekend FROM silver
UNION ALL SELECT 'avg_distance', avg(trip_distance) FILTER (NOT is_weekend),
  avg(trip_distance) FILTER (is_weekend) FROM silver
UNION ALL SELECT 'avg_tip', avg(tip_amount) FILTER (NOT is_weekend),
  avg(tip_amount) FILTER (is_weekend) FROM silver
