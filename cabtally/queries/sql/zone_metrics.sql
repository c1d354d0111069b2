WITH starts AS (
  SELECT pulocationid AS locationid, count(*) AS n, sum(total_amount) AS revenue,
    avg(fare_amount) AS avg_fare, count(DISTINCT dolocationid) AS destinations
  FROM silver
  GROUP BY 1
), ends AS (SELECT dolocationid AS locationid, count(*) AS n FROM silver GROUP BY 1)
SELECT locationid, borough, zone_name, coalesce(starts.n, 0) AS pickups,
  coalesce(ends.n, 0) AS dropoffs, coalesce(revenue, 0) AS total_revenue, avg_fare,
  coalesce(destinations, 0) AS destination_count
FROM zones FULL JOIN starts USING (locationid) FULL JOIN ends USING (locationid)
