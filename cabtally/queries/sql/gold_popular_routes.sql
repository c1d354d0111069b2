SELECT pulocationid, dolocationid, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance
FROM silver
GROUP BY 1, 2
ORDER BY trip_count DESC, pulocationid, dolocationid
LIMIT 20
