WITH parted AS (
  SELECT * REPLACE (
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
         WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN pickup_hour BETWEEN 18 AND 21 THEN 'Evening'
         ELSE 'Night' END AS time_of_day)
  FROM silver
)
SELECT grouping(vendorid, is_weekend, time_of_day)::INTEGER AS rollup_level, vendorid, is_weekend,
  time_of_day, count(*) AS total_trips, sum(total_amount) AS total_revenue,
  avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip,
  count(DISTINCT [pulocationid, dolocationid]) AS route_count
FROM parted
GROUP BY CUBE (vendorid, is_weekend, time_of_day)
HAVING count(*) > 0
