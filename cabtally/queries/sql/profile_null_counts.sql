SELECT count(*) AS row_count, 19 AS column_count, count(*) - count(COLUMNS(*)) FROM trips
