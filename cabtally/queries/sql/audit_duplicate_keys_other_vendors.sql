SELECT $key, count(*) AS count FROM trips WHERE vendorid <> 2 GROUP BY ALL HAVING count(*) > 1
