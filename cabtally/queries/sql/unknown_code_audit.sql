SELECT column_name, code AS code_value, count(*) AS row_count,
  min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM trips UNPIVOT (code FOR column_name IN (
  pulocationid, dolocationid, vendorid, ratecodeid, payment_type))
WHERE CASE WHEN column_name LIKE '%locationid' THEN code NOT IN (SELECT locationid FROM zones)
  ELSE NOT EXISTS (FROM trip_codes k WHERE k.code_field = column_name AND k.code_value = code) END
GROUP BY 1, 2
