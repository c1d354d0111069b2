SELECT *,
  EXISTS (FROM trip_feed WHERE date_trunc('day', tpep_pickup_datetime) = pickup_date) AS refreshed
FROM (
SELECT pickup_date::TIMESTAMP AS pickup_date, count(*) AS total_trips,
  sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration_min
FROM merged_silver
GROUP BY 1
)
