WITH sent AS (
  SELECT vendorid, tpep_pickup_datetime::DATE AS pickup_date,
    date_trunc('month', tpep_pickup_datetime) AS month, count(*) AS n
  FROM trips
  WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
  GROUP BY 1, 2, 3
), months AS (
  SELECT month, vendorid, sum(n) AS own_rows, sum(sum(n)) OVER (PARTITION BY month) - sum(n) AS other_rows
  FROM sent
  GROUP BY 1, 2
), days AS (SELECT month, pickup_date, sum(n) AS all_rows FROM sent GROUP BY 1, 2),
compared AS (
  SELECT vendorid, pickup_date, coalesce(n, 0) AS row_count, all_rows - row_count AS other_today,
    (own_rows - row_count) / nullif(other_rows - other_today, 0) AS ratio
  FROM months JOIN days USING (month) LEFT JOIN sent USING (vendorid, pickup_date)
)
SELECT vendorid, pickup_date, row_count, ratio * other_today AS expected_rows,
  (expected_rows - row_count) / sqrt(expected_rows * (1 + ratio)) AS shortfall
FROM compared
WHERE row_count < 0.7 * expected_rows AND shortfall > 3
