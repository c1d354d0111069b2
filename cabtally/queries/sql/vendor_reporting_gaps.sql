WITH pickups AS (
  SELECT vendorid, tpep_pickup_datetime AS t FROM trips
  WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), gaps AS (
  SELECT vendorid, lag(t) OVER (PARTITION BY vendorid ORDER BY t) AS gap_start, t AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
  FROM pickups
  QUALIFY gap_hours > 6
)
SELECT *, (SELECT count(*) FROM pickups p
           WHERE p.vendorid <> gaps.vendorid AND t > gap_start AND t < gap_end) AS other_rows
FROM gaps
