-- What the ingest job loads, without the lineage times, which come from a clock.
SELECT source_url, vendorid, tpep_pickup_datetime, pulocationid, payment_type, tip_amount,
    total_amount, run_id
FROM ({{clean_yellow_trips}})
WHERE source_url IN (SELECT href FROM ({{link_discovery}}))
