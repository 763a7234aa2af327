SELECT CASE grouping(vendorid, payment_type)
        WHEN 0 THEN 'vendor_payment' WHEN 1 THEN 'vendor' WHEN 2 THEN 'payment' ELSE 'all'
    END AS level,
    vendorid, payment_type, count(*) AS trip_count, sum(total_amount) AS total_sum,
    avg(tip_amount) FILTER (tip_amount >= 0) AS mean_tip
FROM ({{clean_yellow_trips}})
GROUP BY CUBE (vendorid, payment_type)
HAVING count(*) > 0
