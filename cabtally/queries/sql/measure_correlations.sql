WITH measures(i, name) AS (
  VALUES (1, 'average_speed_mph'), (2, 'fare_amount'), (3, 'tip_amount'), (4, 'trip_distance'),
    (5, 'trip_duration_minutes')
), pairs AS (
  SELECT a.name AS column_a, b.name AS column_b, a.i, b.i AS j
  FROM measures a JOIN measures b ON a.i < b.i
), points AS (
  SELECT i, j, v[i] AS x, v[j] AS y
  FROM (SELECT [average_speed_mph, fare_amount, tip_amount, trip_distance, trip_duration_minutes]
          AS v FROM silver)
  JOIN pairs ON isfinite(v[i]) AND isfinite(v[j])
), ranks AS (
  SELECT *,
    rank() OVER (PARTITION BY i, j ORDER BY x) + count(*) OVER (PARTITION BY i, j, x) / 2 AS rx,
    rank() OVER (PARTITION BY i, j ORDER BY y) + count(*) OVER (PARTITION BY i, j, y) / 2 AS ry
  FROM points
)
SELECT column_a, column_b, count(x) AS pair_count,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM pairs LEFT JOIN ranks USING (i, j)
GROUP BY 1, 2
