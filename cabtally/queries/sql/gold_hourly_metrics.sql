SELECT pickup_hour, count(*) AS total_trips, sum(total_amount) AS total_revenue,
  avg(fare_amount) AS avg_fare
FROM silver
GROUP BY 1
