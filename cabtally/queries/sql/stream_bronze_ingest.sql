SELECT DISTINCT *, received_at::DATE AS received_date FROM trip_feed
