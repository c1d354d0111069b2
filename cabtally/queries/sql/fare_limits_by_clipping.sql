-- Each pass hands on the values within three deviations, as long as that removes any.
WITH RECURSIVE passes(pass, ratecodeid, x) AS (
  SELECT 0, ratecodeid, fare_amount / trip_distance AS x FROM silver WHERE x > 0 AND isfinite(x)
  UNION ALL
  SELECT pass + 1, ratecodeid, x
  FROM (
    SELECT *, min(x) OVER code < max(x) OVER code
      AND abs(x - avg(x) OVER code) > 3 * stddev_pop(x) OVER code AS outside
    FROM passes
    WINDOW code AS (PARTITION BY ratecodeid)
  )
  QUALIFY bool_or(outside) OVER (PARTITION BY ratecodeid) AND NOT outside
)
SELECT ratecodeid, max(count(*)) OVER code AS total_trips, count(*) AS kept_trips,
  avg(x) AS mean_per_mile, min(x) AS min_per_mile, max(x) AS max_per_mile
FROM passes
GROUP BY ratecodeid, pass
WINDOW code AS (PARTITION BY ratecodeid)
QUALIFY pass = max(pass) OVER code
