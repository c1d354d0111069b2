-- Common table expressions for cleaning, used by most other files of this folder.
-- judged: every row with its derived columns and the stage at which it fails by itself.
-- ranked: the same with its place among the records of its trip. best: place 1. silver: clean trips.
${p}timed AS (
  SELECT *,
    round(date_diff('second', date_trunc('second', tpep_pickup_datetime),
                    date_trunc('second', tpep_dropoff_datetime)) / 60, 2) AS trip_duration_minutes
  FROM $source
),
${p}enriched AS (
  SELECT *,
    -- Going through text rounds the double's shortest decimal form.
    CASE WHEN trip_duration_minutes > 0
      THEN coalesce(round(TRY_CAST((trip_distance / (trip_duration_minutes / 60))::VARCHAR
                                   AS DECIMAL(38, 20)), 2)::DOUBLE,
                    trip_distance / (trip_duration_minutes / 60))
      ELSE 0 END AS average_speed_mph,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
    tpep_pickup_datetime::DATE AS pickup_date,
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'Morning'
         WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 20 THEN 'Evening'
         ELSE 'Night' END AS time_of_day,
    coalesce(dayofweek(tpep_pickup_datetime) IN (0, 6), false) AS is_weekend
  FROM ${p}timed
),
${p}judged AS (
  SELECT *,
    CASE
      WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
        OR pulocationid IS NULL OR dolocationid IS NULL
        OR coalesce(isnan(fare_amount), true) OR coalesce(isnan(total_amount), true)
        OR coalesce(isnan(trip_distance), true) THEN 'missing'
      WHEN (trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND (vendorid = 2 OR (fare_amount >= 0 AND total_amount >= 0
                              AND (isnan(tip_amount) OR tip_amount >= 0)))) IS NOT TRUE
        THEN 'invalid'
      WHEN trip_duration_minutes <= 0 OR trip_duration_minutes > 1440
        OR average_speed_mph > 100 OR trip_distance > 100 THEN 'outlier'
    END AS stage
  FROM ${p}enriched
),
${p}ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY $key
    ORDER BY total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
      trip_distance DESC NULLS LAST, passenger_count NULLS FIRST, ratecodeid NULLS FIRST,
      store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, extra NULLS FIRST,
      transit_tax NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
      congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST) AS place
  FROM ${p}judged
),
${p}best AS (SELECT * EXCLUDE (place) FROM ${p}ranked WHERE place = 1),
${p}silver AS (SELECT * EXCLUDE (stage) FROM ${p}best WHERE stage IS NULL)
