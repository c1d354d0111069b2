SELECT * EXCLUDE (trip_duration_minutes, average_speed_mph, pickup_hour, pickup_day_of_week,
    pickup_date, time_of_day, is_weekend, stage, place),
  CASE WHEN place > 1 THEN 'duplicate' ELSE stage END AS stage
FROM ranked
WHERE place > 1 OR ranked.stage IS NOT NULL
