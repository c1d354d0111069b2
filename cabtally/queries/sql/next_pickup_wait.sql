SELECT $key, next_pickup,
  (epoch_us(next_pickup) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS wait_seconds
FROM silver
ASOF LEFT JOIN (SELECT pulocationid AS zone, tpep_pickup_datetime AS next_pickup FROM silver)
  ON dolocationid = zone AND tpep_dropoff_datetime <= next_pickup
