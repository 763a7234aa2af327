SELECT vendorid, tpep_pickup_datetime, pulocationid, payment_type, total_amount, run_id, zone_name
FROM ({{clean_yellow_trips}}) JOIN taxi_zones ON locationid = pulocationid
WHERE payment_type = 4 AND service_zone = 'Airport'
