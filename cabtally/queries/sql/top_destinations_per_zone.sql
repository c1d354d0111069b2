SELECT pulocationid, is_weekend,
  (row_number() OVER (origin ORDER BY count(*) DESC, dolocationid))::INTEGER AS destination_rank,
  dolocationid, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
  count(*) / sum(count(*)) OVER origin AS origin_share
FROM silver
GROUP BY pulocationid, is_weekend, dolocationid
WINDOW origin AS (PARTITION BY pulocationid, is_weekend)
QUALIFY destination_rank <= 3
