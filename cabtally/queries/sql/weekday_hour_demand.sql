WITH grid AS (
  SELECT (i // 24 + 1)::INTEGER AS pickup_day_of_week, (i % 24)::INTEGER AS pickup_hour
  FROM range(168) hours(i)
)
SELECT pickup_day_of_week, pickup_hour, count(pickup_date) AS total_trips,
  count(DISTINCT pickup_date) AS active_days, avg(fare_amount) AS avg_fare,
  60 * sum(trip_distance) / sum(trip_duration_minutes) AS traffic_mph
FROM grid LEFT JOIN silver USING (pickup_day_of_week, pickup_hour)
GROUP BY 1, 2
