SELECT vendorid, tpep_pickup_datetime, pulocationid, payment_type, total_amount, run_id
FROM ({{clean_yellow_trips}})
WHERE pickup >= '2025-03-08 18:00:00' AND pickup < '2025-03-09 06:00:00'
