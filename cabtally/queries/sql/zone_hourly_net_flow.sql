WITH hours AS (
  SELECT locationid, date_trunc('hour', t) AS hour_start, count(*) FILTER (starts) AS pickups,
    count(*) FILTER (NOT starts) AS dropoffs, dropoffs - pickups AS net_inflow
  FROM (
    SELECT pulocationid AS locationid, tpep_pickup_datetime AS t, true AS starts FROM silver
    UNION ALL SELECT dolocationid, tpep_dropoff_datetime, false FROM silver
  )
  GROUP BY 1, 2
)
SELECT *,
  (sum(net_inflow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT
    AS day_net_inflow
FROM hours
