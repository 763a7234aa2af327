SELECT vendorid, payment_type, count(*) AS total_trips, 1 AS rn
FROM ({{clean_yellow_trips}})
GROUP BY vendorid, payment_type
QUALIFY total_trips = max(total_trips) OVER (PARTITION BY vendorid)
