SELECT vendorid, strftime(pickup_date, '%Y-%m') AS pickup_month, count(*) AS row_count,
  count(*) FILTER (place > 1) AS surplus_rows,
  count(*) FILTER (stage = 'missing') AS missing_rows,
  count(*) FILTER (least(fare_amount, tip_amount, total_amount) < 0) AS negative_rows,
  count(*) FILTER (trip_distance <= 0) AS no_distance_rows,
  count(*) FILTER (tpep_dropoff_datetime <= tpep_pickup_datetime) AS bad_time_rows,
  count(*) FILTER (place = 1 AND stage IS NULL) AS silver_rows,
  silver_rows / row_count AS pass_rate
FROM ranked
GROUP BY 1, 2
