WITH months AS (
  SELECT strftime(pickup_date, '%Y-%m') AS pickup_month,
    sum(coalesce(TRY_CAST(round(100 * COLUMNS('_amount|extra|_tax|_surcharge|_fee')) AS BIGINT), 0))
  FROM silver
  GROUP BY 1
), completed AS (
  SELECT *, total_amount - fare_amount - extra - transit_tax - tip_amount - tolls_amount
    - improvement_surcharge - congestion_surcharge - airport_fee AS unexplained
  FROM months
)
SELECT pickup_month, name AS component, value::BIGINT AS cents,
  value / nullif(total_amount, 0) AS revenue_share
FROM (UNPIVOT completed ON COLUMNS(* EXCLUDE (pickup_month, total_amount)))
