SELECT vendorid, count(*) AS row_count,
  count(*) FILTER (fare_amount > 0 AND tip_amount > 0 AND total_amount > 0) AS all_positive_rows,
  count(*) FILTER (fare_amount < 0 OR tip_amount < 0 OR total_amount < 0) AS any_negative_rows
FROM trips
GROUP BY 1
