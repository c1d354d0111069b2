WITH routes AS (
  SELECT pulocationid, dolocationid, count(*) AS n, sum(total_amount) AS revenue
  FROM silver
  GROUP BY 1, 2
)
SELECT r.pulocationid, r.dolocationid, r.n AS trip_count, row_number() OVER busiest AS route_rank,
  sum(r.n) OVER busiest / sum(r.n) OVER () AS cumulative_trip_share,
  sum(r.revenue) OVER busiest AS cumulative_revenue, coalesce(back.n, 0) AS return_trips
FROM routes r
LEFT JOIN routes back ON back.pulocationid = r.dolocationid AND back.dolocationid = r.pulocationid
WINDOW busiest AS (ORDER BY r.n DESC, r.pulocationid, r.dolocationid)
