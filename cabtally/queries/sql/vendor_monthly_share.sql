WITH months AS (
  SELECT date_trunc('month', pickup_date) AS month, vendorid, count(*) AS total_trips,
    sum(total_amount) AS total_revenue
  FROM silver
  GROUP BY 1, 2
)
SELECT strftime(m.month, '%Y-%m') AS pickup_month, m.vendorid, m.total_trips, m.total_revenue,
  m.total_trips / sum(m.total_trips) OVER (PARTITION BY m.month) AS trip_share,
  (rank() OVER (PARTITION BY m.month ORDER BY m.total_trips DESC))::INTEGER AS vendor_rank,
  m.total_trips / e.total_trips AS month_ratio
FROM months m
LEFT JOIN months e
  ON e.vendorid IS NOT DISTINCT FROM m.vendorid AND e.month + INTERVAL 1 MONTH = m.month
