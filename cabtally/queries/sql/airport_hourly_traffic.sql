SELECT locationid, zone_name, hour(t)::INTEGER AS hour_of_day, count(*) FILTER (starts) AS pickups,
  count(*) FILTER (NOT starts) AS dropoffs, dropoffs - pickups AS net_inflow
FROM (
  SELECT pulocationid AS locationid, tpep_pickup_datetime AS t, true AS starts FROM silver
  UNION ALL SELECT dolocationid, tpep_dropoff_datetime, false FROM silver
) JOIN zones USING (locationid)
WHERE service_zone = 'Airport'
GROUP BY 1, 2, 3
