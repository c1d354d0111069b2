WITH survivors AS (
  SELECT * EXCLUDE (trip_duration_minutes, average_speed_mph, pickup_hour, pickup_day_of_week,
    pickup_date, time_of_day, is_weekend, stage)
  FROM best
)
SELECT name AS column_name, value AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM survivors) ON COLUMNS(*))
WHERE value > 0
