SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    total_amount, first_url AS source_url, copies, file_count
FROM (
    SELECT * EXCLUDE source_url, min(source_url) AS first_url, count(*) AS copies,
        count(DISTINCT source_url) AS file_count
    FROM yellow_trips
    GROUP BY ALL
)
