SELECT date_trunc('hour', received_at) AS hour_start, vendorid,
  sum(copies)::BIGINT AS delivered_rows, count(*) AS record_count,
  count(*) FILTER (stage = 'missing') AS missing_records,
  count(*) FILTER (stage = 'invalid') AS invalid_records,
  count(*) FILTER (stage = 'outlier') AS outlier_records,
  count(*) FILTER (stage IS NULL) AS passed_records
FROM record_judged
JOIN (SELECT record_id, count(*) AS copies FROM trip_feed GROUP BY 1) USING (record_id)
GROUP BY 1, 2
