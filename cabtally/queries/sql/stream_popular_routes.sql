WITH counts AS (
  SELECT date_trunc('week', pickup_date)::DATE AS week_start, pulocationid, dolocationid,
    count(*) AS trip_count
  FROM (SELECT DISTINCT $key, pickup_date FROM judged WHERE stage IS NULL)
  GROUP BY 1, 2, 3
)
SELECT week_start, (row_number() OVER week)::INTEGER AS route_rank, pulocationid, dolocationid,
  trip_count
FROM counts
WINDOW week AS (PARTITION BY week_start ORDER BY trip_count DESC, pulocationid, dolocationid)
QUALIFY route_rank <= 20
