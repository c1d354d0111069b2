SELECT * FROM (
  SELECT * EXCLUDE (trip_duration_minutes, average_speed_mph, pickup_hour, pickup_day_of_week,
    pickup_date, time_of_day, is_weekend, stage)
  FROM best
  UNION ALL BY NAME SELECT * FROM trip_feed
)
QUALIFY row_number() OVER (
  PARTITION BY $key ORDER BY received_at DESC NULLS LAST, record_id DESC) = 1
