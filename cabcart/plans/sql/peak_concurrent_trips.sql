WITH trips AS (
    SELECT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM yellow_trips
    WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOUR
),
events AS (
    SELECT *, sum(step) OVER (PARTITION BY vendorid ORDER BY instant)::BIGINT AS under_way
    FROM (
        SELECT vendorid, pickup AS instant, 1 AS step FROM trips
        UNION ALL
        SELECT vendorid, dropoff, -1 FROM trips
    )
)
SELECT vendorid, instant::DATE AS pickup_date, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM events
WHERE step = 1
GROUP BY ALL
