WITH readings AS (
  SELECT measure_name, date_trunc('month', pickup_date) AS month, x
  FROM silver UNPIVOT (x FOR measure_name IN (
    fare_amount, tip_amount, trip_distance, trip_duration_minutes))
  WHERE isfinite(x)
), sides AS (
  SELECT *, true AS is_new FROM readings
  UNION ALL SELECT measure_name, month + INTERVAL 1 MONTH, x, false FROM readings
), shares AS (
  SELECT measure_name, month,
    count(*) FILTER (is_new) OVER pair AS value_count,
    count(*) FILTER (NOT is_new) OVER pair AS previous_count,
    count(*) FILTER (is_new) OVER (pair ORDER BY x) / value_count
      - count(*) FILTER (NOT is_new) OVER (pair ORDER BY x) / previous_count AS difference
  FROM sides
  WINDOW pair AS (PARTITION BY measure_name, month)
)
SELECT measure_name, strftime(month, '%Y-%m') AS pickup_month, value_count, previous_count,
  max(abs(difference)) AS drift
FROM shares
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
