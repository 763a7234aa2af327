-- The three marts of a relation named trips, in one table.
SELECT mart, vendorid, payment_type, day_of_week, pickup_hour, n, sum_of_tips, max, min
FROM (
    SELECT 'vendor_tip_stats' AS mart, vendorid, count(*) AS n, sum(tip_amount) AS sum_of_tips,
        max(tip_amount) AS max, min(tip_amount) AS min
    FROM trips
    WHERE tip_amount >= 0
    GROUP BY vendorid
    UNION ALL BY NAME
    SELECT 'vendor_top_payment_type' AS mart, vendorid, payment_type, count(*) AS n
    FROM trips
    GROUP BY vendorid, payment_type
    QUALIFY n = max(n) OVER (PARTITION BY vendorid)
    UNION ALL BY NAME
    SELECT 'weekday_quietest_hour' AS mart, dayofweek(pickup)::INT AS day_of_week,
        hour(pickup)::INT AS pickup_hour, count(*) AS n
    FROM trips
    GROUP BY day_of_week, pickup_hour
    QUALIFY n = min(n) OVER (PARTITION BY day_of_week)
)
