WITH windows AS (
  SELECT pulocationid, tpep_pickup_datetime AS window_start, count(*) OVER ahead AS total_trips,
    sum(total_amount) OVER ahead AS total_revenue
  FROM silver
  WINDOW ahead AS (PARTITION BY pulocationid ORDER BY epoch_us(tpep_pickup_datetime)
                   RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY total_trips DESC, window_start) = 1
