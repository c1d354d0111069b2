WITH changes AS (
  SELECT tpep_pickup_datetime AS t, 1 AS change FROM silver
  UNION ALL SELECT tpep_dropoff_datetime, -1 FROM silver
  UNION ALL SELECT date_trunc('day', tpep_dropoff_datetime), 0 FROM silver
), levels AS (
  SELECT t, sum(sum(change)) OVER (ORDER BY t) AS under_way FROM changes GROUP BY t
)
SELECT t::DATE AS service_date, under_way::BIGINT AS peak_trips, t AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY t::DATE ORDER BY under_way DESC, t) = 1
