SELECT
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
         WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN pickup_hour BETWEEN 18 AND 21 THEN 'Evening'
         ELSE 'Night' END AS time_of_day,
  count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance
FROM silver
GROUP BY 1
