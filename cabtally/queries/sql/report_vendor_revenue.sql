SELECT vendorid::VARCHAR AS vendor, sum(total_amount) / 1000000 AS revenue_millions,
  format('{:,} trips', count(*)) AS trips_label
FROM silver
GROUP BY 1
