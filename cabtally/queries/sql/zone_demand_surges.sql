WITH hours AS (
  SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS total_trips
  FROM silver
  GROUP BY 1, 2
), compared AS (
  SELECT h.pulocationid, h.hour_start, h.total_trips,
    count(d.pickup_date) AS days, coalesce(sum(o.total_trips), 0) AS trips
  FROM hours h
  LEFT JOIN (SELECT DISTINCT pickup_date FROM silver) d
    ON abs(d.pickup_date - h.hour_start::DATE) IN (7, 14, 21, 28)
  LEFT JOIN hours o
    ON o.pulocationid = h.pulocationid AND o.hour_start = d.pickup_date + h.hour_start::TIME
  GROUP BY 1, 2, 3
), surging AS (
  SELECT pulocationid, hour_start,
    hour_start - to_hours(row_number() OVER (PARTITION BY pulocationid ORDER BY hour_start)) AS run
  FROM compared
  WHERE days > 0 AND total_trips >= 10 AND total_trips * days >= 3 * trips
), surges AS (
  SELECT pulocationid, hour_start, min(hour_start) OVER run AS surge_start, count(*) OVER run AS surge_hours
  FROM surging
  WINDOW run AS (PARTITION BY pulocationid, run)
)
SELECT pulocationid, hour_start, total_trips, trips / nullif(days, 0) AS usual_trips,
  surge_start, surge_hours
FROM compared LEFT JOIN surges USING (pulocationid, hour_start)
