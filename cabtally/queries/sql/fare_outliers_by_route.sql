WITH paid AS (
  SELECT $key, fare_amount FROM silver WHERE fare_amount > 0 AND isfinite(fare_amount)
), quartiles AS (
  SELECT pulocationid, dolocationid,
    list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1_fare,
    list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3_fare
  FROM paid
  GROUP BY 1, 2
  HAVING count(*) >= 5
)
SELECT *,
  CASE WHEN round(fare_amount * 100) > 4 * round(q3_fare * 100) - 3 * round(q1_fare * 100)
         THEN 'high'
       WHEN round(fare_amount * 100) < 4 * round(q1_fare * 100) - 3 * round(q3_fare * 100)
         THEN 'low' END AS side
FROM paid JOIN quartiles USING (pulocationid, dolocationid)
WHERE side IS NOT NULL
