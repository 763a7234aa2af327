SELECT pulocationid AS source, dolocationid AS target,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS cost
FROM (
    SELECT *,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM yellow_trips
)
WHERE pulocationid <> dolocationid AND seconds BETWEEN 60 AND 10800
GROUP BY pulocationid, dolocationid
