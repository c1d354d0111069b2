WITH delays AS (
  SELECT vendorid, (epoch_us(min(received_at)) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS delay
  FROM (SELECT $key, received_at FROM trip_feed UNION ALL SELECT $key, NULL FROM trips)
  WHERE tpep_dropoff_datetime IS NOT NULL
  GROUP BY $key
  HAVING count(*) = count(received_at)
)
SELECT vendorid, count(*) AS trip_count,
  list_sort(list(delay))[(count(*) + 1) // 2] AS median_seconds,
  list_sort(list(delay))[(9 * count(*) + 9) // 10] AS p90_seconds,
  list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_seconds,
  max(delay) AS max_seconds
FROM delays
GROUP BY 1
