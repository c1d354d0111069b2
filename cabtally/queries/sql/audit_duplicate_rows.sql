SELECT $key, * EXCLUDE ($key)
FROM trips
SEMI JOIN (SELECT $key FROM trips GROUP BY $key HAVING count(*) > 1) USING ($key)
