WITH flows AS (
  SELECT coalesce(a.borough, 'Unknown') AS pickup_borough,
    coalesce(b.borough, 'Unknown') AS dropoff_borough, count(*) AS total_trips,
    sum(total_amount) AS total_revenue, avg(trip_duration_minutes) AS avg_duration_min
  FROM silver
  LEFT JOIN zones a ON a.locationid = pulocationid
  LEFT JOIN zones b ON b.locationid = dolocationid
  GROUP BY 1, 2
)
SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY pickup_borough) AS origin_share
FROM flows
