WITH days AS (
    SELECT vendorid, pickup::DATE AS pickup_date, count(*) AS trip_count
    FROM ({{clean_yellow_trips}})
    GROUP BY ALL
)
SELECT d.vendorid, d.pickup_date, d.trip_count,
    sum(if(d.pickup_date - e.pickup_date < 7, e.trip_count, 0)) / 7 AS mean_7d,
    sum(if(d.pickup_date - e.pickup_date = 7, e.trip_count, 0))::BIGINT AS week_before_count,
    sum(e.trip_count)::BIGINT AS running_count
FROM days d
JOIN days e ON e.vendorid IS NOT DISTINCT FROM d.vendorid AND e.pickup_date <= d.pickup_date
GROUP BY ALL
