SELECT * FROM trips WHERE vendorid <> 2 AND least(fare_amount, tip_amount, total_amount) < 0
