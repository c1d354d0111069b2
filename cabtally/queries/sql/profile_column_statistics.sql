WITH numbers AS (
  SELECT COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
  FROM (FROM trips UNION ALL BY NAME SELECT NULL AS vendorid)
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value,
  CASE WHEN count(x) > 1 AND NOT bool_and(isfinite(x)) THEN 'NaN'::DOUBLE
    ELSE stddev_samp(x) FILTER (isfinite(x)) END AS stddev_value,
  min(x) AS min_value, max(x) AS max_value, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY 1
UNION ALL
SELECT 'store_and_fwd_flag', count(store_and_fwd_flag), NULL, NULL, NULL, NULL,
  min(store_and_fwd_flag), max(store_and_fwd_flag)
FROM trips
