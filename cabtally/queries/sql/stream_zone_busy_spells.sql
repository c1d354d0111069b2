WITH pickups AS (
  SELECT pulocationid, tpep_pickup_datetime AS t,
    t > lag(t) OVER (PARTITION BY pulocationid ORDER BY t) + INTERVAL 15 MINUTES AS breaks
  FROM (SELECT DISTINCT $key FROM trip_feed)
  WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY pulocationid ORDER BY t) AS spell
  FROM pickups
)
SELECT pulocationid, min(t) AS first_pickup, max(t) AS last_pickup, count(*) AS total_trips
FROM numbered
GROUP BY pulocationid, spell
