WITH records AS (
  SELECT DISTINCT $key, record_id, received_at, trip_distance, fare_amount, tip_amount,
    total_amount, [trip_distance, fare_amount, tip_amount, total_amount] AS figures
  FROM trip_feed
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), openers AS (
  SELECT * FROM records
  QUALIFY figures IS DISTINCT FROM
    lag(figures) OVER (PARTITION BY $key ORDER BY received_at, record_id)
)
SELECT $key, (row_number() OVER trip)::INTEGER AS version_no, record_id, trip_distance,
  fare_amount, tip_amount, total_amount, received_at AS valid_from,
  lead(received_at) OVER trip AS valid_to
FROM openers
WINDOW trip AS (PARTITION BY $key ORDER BY received_at, record_id)
