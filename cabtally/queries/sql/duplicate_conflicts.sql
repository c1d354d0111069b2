SELECT $key, count(*) AS row_count, count(DISTINCT trips) AS distinct_rows,
  concat_ws(',',
    if(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
    if(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
    if(count(DISTINCT [ratecodeid]) > 1, 'ratecodeid', NULL),
    if(count(DISTINCT [store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
    if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
    if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
    if(count(DISTINCT [extra]) > 1, 'extra', NULL),
    if(count(DISTINCT [transit_tax]) > 1, 'transit_tax', NULL),
    if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
    if(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
    if(count(DISTINCT [improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
    if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL),
    if(count(DISTINCT [congestion_surcharge]) > 1, 'congestion_surcharge', NULL),
    if(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL)
  ) AS differing_columns,
  CASE WHEN distinct_rows = 1 THEN 'identical'
    WHEN list_has_any(list(total_amount) FILTER (total_amount > 0 AND isfinite(total_amount)),
                      list(-total_amount)) THEN 'reversal'
    ELSE 'conflict' END AS kind
FROM trips
GROUP BY $key
HAVING count(*) > 1
