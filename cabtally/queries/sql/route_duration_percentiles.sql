SELECT pulocationid, dolocationid, time_of_day, count(*) AS trip_count,
  list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
  list_sort(list(trip_duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
  p90_minutes / median_minutes AS delay_ratio
FROM silver
GROUP BY 1, 2, 3
