SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, count(*) AS total_trips,
  sum(total_amount) AS total_revenue, min(tpep_pickup_datetime) AS first_pickup,
  max(tpep_pickup_datetime) AS last_pickup
FROM (
  SELECT * FROM silver WHERE strftime(pickup_date, '%Y-%m') <> '2024-03'
  UNION ALL SELECT * FROM merged_silver WHERE strftime(pickup_date, '%Y-%m') = '2024-03'
)
GROUP BY 1
