WITH compared AS (
  SELECT
    coalesce(o.vendorid, n.vendorid) AS vendorid,
    coalesce(o.tpep_pickup_datetime, n.tpep_pickup_datetime) AS tpep_pickup_datetime,
    coalesce(o.tpep_dropoff_datetime, n.tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    coalesce(o.pulocationid, n.pulocationid) AS pulocationid,
    coalesce(o.dolocationid, n.dolocationid) AS dolocationid,
    CASE WHEN o.pickup_date IS NULL THEN 'added' WHEN n.pickup_date IS NULL THEN 'removed'
      ELSE 'changed' END AS change_type,
    CASE WHEN o.pickup_date = n.pickup_date THEN concat_ws(',',
      if(o.passenger_count IS DISTINCT FROM n.passenger_count, 'passenger_count', NULL),
      if(o.trip_distance IS DISTINCT FROM n.trip_distance, 'trip_distance', NULL),
      if(o.ratecodeid IS DISTINCT FROM n.ratecodeid, 'ratecodeid', NULL),
      if(o.store_and_fwd_flag IS DISTINCT FROM n.store_and_fwd_flag, 'store_and_fwd_flag', NULL),
      if(o.payment_type IS DISTINCT FROM n.payment_type, 'payment_type', NULL),
      if(o.fare_amount IS DISTINCT FROM n.fare_amount, 'fare_amount', NULL),
      if(o.extra IS DISTINCT FROM n.extra, 'extra', NULL),
      if(o.transit_tax IS DISTINCT FROM n.transit_tax, 'transit_tax', NULL),
      if(o.tip_amount IS DISTINCT FROM n.tip_amount, 'tip_amount', NULL),
      if(o.tolls_amount IS DISTINCT FROM n.tolls_amount, 'tolls_amount', NULL),
      if(o.improvement_surcharge IS DISTINCT FROM n.improvement_surcharge, 'improvement_surcharge', NULL),
      if(o.total_amount IS DISTINCT FROM n.total_amount, 'total_amount', NULL),
      if(o.congestion_surcharge IS DISTINCT FROM n.congestion_surcharge, 'congestion_surcharge', NULL),
      if(o.airport_fee IS DISTINCT FROM n.airport_fee, 'airport_fee', NULL)
    ) END AS changed_columns,
    o.total_amount AS old_total, n.total_amount AS new_total
  FROM silver o FULL JOIN merged_silver n
    ON o.vendorid IS NOT DISTINCT FROM n.vendorid
    AND o.tpep_pickup_datetime = n.tpep_pickup_datetime
    AND o.tpep_dropoff_datetime = n.tpep_dropoff_datetime
    AND o.pulocationid = n.pulocationid AND o.dolocationid = n.dolocationid
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
