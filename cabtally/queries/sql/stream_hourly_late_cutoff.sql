WITH kept AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start,
    received_at > hour_start + INTERVAL 3 HOURS AS late,
    CASE WHEN isfinite(total_amount) THEN round(total_amount * 100)::BIGINT ELSE 0 END AS cents
  FROM record_judged
  WHERE stage IS NULL
)
SELECT hour_start, count(*) FILTER (NOT late) AS on_time_records,
  sum(if(late, 0, cents))::BIGINT AS on_time_cents, count(*) FILTER (late) AS late_records,
  sum(if(late, cents, 0))::BIGINT AS late_cents
FROM kept
GROUP BY 1
