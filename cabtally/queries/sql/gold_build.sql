WITH labelled AS (
  SELECT total_amount, fare_amount, pulocationid, dolocationid,
    pickup_date::VARCHAR AS daily_metrics,
    pickup_hour::VARCHAR AS hourly_metrics,
    is_weekend::VARCHAR AS weekend_comparison,
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
         WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN pickup_hour BETWEEN 18 AND 21 THEN 'Evening'
         ELSE 'Night' END AS time_of_day,
    coalesce(vendorid::VARCHAR, 'null') AS vendor_metrics
  FROM silver
)
SELECT table_name, group_label, count(*) AS total_trips, sum(total_amount) AS total_revenue,
  avg(fare_amount) AS avg_fare
FROM labelled UNPIVOT (group_label FOR table_name IN (
  daily_metrics, hourly_metrics, weekend_comparison, time_of_day, vendor_metrics))
GROUP BY ALL
UNION ALL SELECT 'summary', 'all', count(*), sum(total_amount), avg(fare_amount) FROM labelled
UNION ALL (
  SELECT 'popular_routes', pulocationid || '-' || dolocationid, count(*), NULL, avg(fare_amount)
  FROM labelled
  GROUP BY pulocationid, dolocationid
  ORDER BY count(*) DESC, pulocationid, dolocationid
  LIMIT 20
)
