(SELECT 'busiest_hour' AS insight, pickup_hour || ':00' AS winner, count(*)::DOUBLE AS insight_value
 FROM silver GROUP BY pickup_hour ORDER BY 3 DESC, pickup_hour LIMIT 1)
UNION ALL
(SELECT 'highest_fare_hour', pickup_hour || ':00', avg(fare_amount)
 FROM silver GROUP BY pickup_hour ORDER BY 3 DESC, pickup_hour LIMIT 1)
UNION ALL
(SELECT 'top_revenue_period',
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
         WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN pickup_hour BETWEEN 18 AND 21 THEN 'Evening'
         ELSE 'Night' END, sum(total_amount)
 FROM silver GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
