SELECT * EXCLUDE (trip_duration_minutes, average_speed_mph, pickup_hour, pickup_day_of_week,
    pickup_date, time_of_day, is_weekend, stage)
FROM best
WHERE stage IS DISTINCT FROM 'missing'
