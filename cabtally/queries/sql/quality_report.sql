SELECT count(*) AS rows_before, count(stage) AS issues, count(*) - count(stage) AS rows_after,
  count(*) FILTER (trip_duration_minutes <= 0) AS zero_time,
  count(*) FILTER (trip_duration_minutes > 1440) AS too_long,
  count(*) FILTER (average_speed_mph > 100) AS too_fast,
  count(*) FILTER (trip_distance > 100) AS too_far
FROM best
WHERE stage IS NULL OR stage = 'outlier'
