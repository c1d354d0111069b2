WITH amounts AS (
  SELECT pickup_date, place = 1 AND stage IS NULL AS clean,
    CASE WHEN isfinite(total_amount) THEN round(total_amount * 100)::BIGINT ELSE 0 END AS cents
  FROM ranked
)
SELECT pickup_date, count(*) AS bronze_rows, count(*) FILTER (clean) AS silver_rows,
  count(*) FILTER (NOT clean) AS rejected_rows, count(*) FILTER (clean) AS gold_trips,
  sum(cents)::BIGINT AS bronze_cents, sum(if(clean, cents, 0))::BIGINT AS silver_cents,
  sum(if(clean, 0, cents))::BIGINT AS rejected_cents
FROM amounts
GROUP BY 1
