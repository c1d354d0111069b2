WITH top_routes AS (
  SELECT count(*) AS n FROM silver GROUP BY pulocationid, dolocationid ORDER BY n DESC LIMIT 20
)
SELECT 'bronze' AS layer, 'bronze' AS table_name, count(*) AS row_count, 19 AS column_count,
  count(*) AS total_trips FROM trips
UNION ALL SELECT 'silver', 'silver', count(*), 26, count(*) FROM silver
UNION ALL SELECT 'gold', 'daily_metrics', count(DISTINCT pickup_date), 6, count(*) FROM silver
UNION ALL SELECT 'gold', 'hourly_metrics', count(DISTINCT pickup_hour), 4, count(*) FROM silver
UNION ALL SELECT 'gold', 'popular_routes', count(*), 5, coalesce(sum(n), 0)::BIGINT FROM top_routes
UNION ALL SELECT 'gold', 'weekend_comparison', count(DISTINCT is_weekend), 6, count(*) FROM silver
UNION ALL SELECT 'gold', 'time_of_day', count(DISTINCT
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
         WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN pickup_hour BETWEEN 18 AND 21 THEN 'Evening'
         ELSE 'Night' END), 5, count(*) FROM silver
UNION ALL SELECT 'gold', 'vendor_metrics', count(DISTINCT [vendorid]), 6, count(*) FROM silver
UNION ALL SELECT 'gold', 'summary', 1, 8, count(*) FROM silver
