WITH texts AS (
  SELECT *, nullif(trim(tpep_pickup_datetime, ' '), '') AS pickup,
    nullif(trim(tpep_dropoff_datetime, ' '), '') AS dropoff
  FROM trip_archive
)
SELECT vendorid, TRY_CAST(pickup AS TIMESTAMP) AS tpep_pickup_datetime,
  TRY_CAST(dropoff AS TIMESTAMP) AS tpep_dropoff_datetime,
  CASE WHEN passenger_count = floor(passenger_count) THEN TRY_CAST(passenger_count AS BIGINT) END
    AS passenger_count,
  trip_distance,
  CASE WHEN ratecodeid = floor(ratecodeid) THEN TRY_CAST(ratecodeid AS BIGINT) END AS ratecodeid,
  store_and_fwd_flag, pulocationid, dolocationid,
  (SELECT min(code_value) FROM trip_codes WHERE code_field = 'payment_type'
     AND lower(trim(code_label, ' ')) = lower(trim(texts.payment_type, ' '))) AS payment_type,
  fare_amount::DOUBLE AS fare_amount, extra::DOUBLE AS extra, transit_tax::DOUBLE AS transit_tax,
  tip_amount::DOUBLE AS tip_amount, tolls_amount::DOUBLE AS tolls_amount,
  improvement_surcharge::DOUBLE AS improvement_surcharge, total_amount::DOUBLE AS total_amount,
  NULL::DOUBLE AS congestion_surcharge, NULL::DOUBLE AS airport_fee
FROM texts
-- A time is readable if it prints back as the same text.
WHERE pickup IS NOT DISTINCT FROM strftime(TRY_CAST(pickup AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
  AND dropoff IS NOT DISTINCT FROM strftime(TRY_CAST(dropoff AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
