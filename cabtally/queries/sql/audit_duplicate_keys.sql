SELECT $key, count(*) AS count FROM trips GROUP BY ALL HAVING count(*) > 1
