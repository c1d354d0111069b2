SELECT $key, trip_distance, trip_duration_minutes, average_speed_mph, total_amount
FROM best
WHERE stage = 'outlier'
