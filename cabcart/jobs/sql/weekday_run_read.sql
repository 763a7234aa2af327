SELECT vendorid, tpep_pickup_datetime, pulocationid, payment_type, total_amount, run_id
FROM ({{clean_yellow_trips}})
WHERE dayname(pickup) = 'Sunday'
