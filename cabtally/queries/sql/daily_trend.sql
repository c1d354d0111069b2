WITH days AS (
  SELECT pickup_date, count(*) AS total_trips, sum(total_amount) AS total_revenue
  FROM silver
  GROUP BY 1
)
SELECT *, (sum(total_trips) OVER week)::BIGINT AS trips_7d,
  sum(total_revenue) OVER week AS revenue_7d,
  sum(total_revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date)
    AS month_to_date_revenue,
  total_trips / (SELECT e.total_trips FROM days e WHERE e.pickup_date = days.pickup_date - 7)
    AS week_ratio
FROM days
WINDOW week AS (ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING)
