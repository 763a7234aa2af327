-- One row per source row of either family.
SELECT 'yellow' AS taxi_type, source_url, tpep_pickup_datetime AS pickup FROM yellow_trips
UNION ALL
SELECT 'green', source_url, pickup FROM ({{timed_green_trips}})
