WITH counts AS (
  SELECT 1 AS load_no, (SELECT count(*) FROM trip_feed) AS row_count, *
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trip_feed) ON COLUMNS(*))
  UNION ALL SELECT 2, (SELECT count(*) FROM trip_archive), *
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trip_archive) ON COLUMNS(*))
  UNION ALL SELECT 3, (SELECT count(*) FROM trips), *
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trips) ON COLUMNS(*))
), layouts AS (
  SELECT 1 AS load_no, row_number() OVER () AS ordinal, * FROM (DESCRIBE trip_feed)
  UNION ALL SELECT 2, row_number() OVER (), * FROM (DESCRIBE trip_archive)
  UNION ALL SELECT 3, row_number() OVER (), * FROM (DESCRIBE trips)
)
SELECT l.load_no, ordinal::INTEGER AS ordinal, column_name,
  CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    ELSE lower(column_type) END AS data_type,
  true AS is_nullable, row_count, value AS non_null_count
FROM layouts l JOIN counts n ON n.load_no = l.load_no AND n.name = l.column_name
