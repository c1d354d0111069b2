SELECT count(*) AS all_positive_rows
FROM trips
WHERE fare_amount > 0 AND tip_amount > 0 AND total_amount > 0
