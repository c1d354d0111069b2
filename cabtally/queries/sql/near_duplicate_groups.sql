WITH RECURSIVE points AS (
  SELECT $key, trip_distance, epoch_us(tpep_pickup_datetime) AS x,
    epoch_us(tpep_dropoff_datetime) AS y, row_number() OVER (ORDER BY x, y, $key) AS id
  FROM silver
), links AS (
  SELECT a.id, b.id AS other
  FROM points a JOIN points b USING (pulocationid, dolocationid, trip_distance)
  WHERE a.vendorid IS NOT DISTINCT FROM b.vendorid AND a.id <> b.id
    AND abs(a.x - b.x) <= 30000000 AND abs(a.y - b.y) <= 30000000
), reachable(id, other) AS (
  SELECT * FROM links
  UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
), groups AS (SELECT id, min(other) AS leader, count(*) AS group_size FROM reachable GROUP BY 1)
SELECT $key, group_pickup, group_dropoff, group_size
FROM points
JOIN groups USING (id)
JOIN (SELECT id AS leader, tpep_pickup_datetime AS group_pickup,
        tpep_dropoff_datetime AS group_dropoff FROM points) USING (leader)
