WITH placed AS (
  SELECT coalesce(borough, 'Unknown') AS borough,
    time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
      AS window_start
  FROM (SELECT DISTINCT $key FROM trip_feed) LEFT JOIN zones ON locationid = pulocationid
  WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT borough, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_trips
FROM placed
GROUP BY 1, 2
