SELECT 'bronze' AS table_name, 1 AS attempt, count(*) AS row_count, NULL::DOUBLE AS total_revenue
FROM trips
UNION ALL SELECT 'silver', 1, count(*), sum(total_amount) FROM silver
UNION ALL SELECT 'daily_metrics', 1, count(DISTINCT pickup_date), sum(total_amount) FROM silver
UNION ALL SELECT 'hourly_metrics', 1, count(DISTINCT pickup_hour), sum(total_amount) FROM silver
UNION ALL SELECT 'popular_routes', 1, least(20, count(DISTINCT [pulocationid, dolocationid])), NULL
  FROM silver
UNION ALL SELECT 'weekend_comparison', 2, count(DISTINCT is_weekend), sum(total_amount) FROM silver
UNION ALL SELECT 'time_of_day', 2, count(DISTINCT
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
         WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN pickup_hour BETWEEN 18 AND 21 THEN 'Evening'
         ELSE 'Night' END), sum(total_amount) FROM silver
UNION ALL SELECT 'vendor_metrics', 2, count(DISTINCT [vendorid]), sum(total_amount) FROM silver
UNION ALL SELECT 'summary', 2, 1, sum(total_amount) FROM silver
