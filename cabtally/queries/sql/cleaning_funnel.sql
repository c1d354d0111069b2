WITH fates AS (
  SELECT CASE WHEN place > 1 THEN 1 WHEN stage = 'missing' THEN 2 WHEN stage = 'invalid' THEN 3
    WHEN stage = 'outlier' THEN 4 ELSE 5 END AS last_step
  FROM ranked
)
SELECT step, stage,
  (SELECT count(*) FROM fates WHERE last_step >= step) AS rows_in,
  (SELECT count(*) FROM fates WHERE last_step = step) AS rows_removed,
  (SELECT count(*) FROM fates WHERE last_step > step) AS rows_out
FROM (VALUES (1, 'duplicate'), (2, 'missing'), (3, 'invalid'), (4, 'outlier')) stages(step, stage)
