SELECT vendorid, payment_type, count(*) AS tip_count, quantile_cont(tip_amount, 0.5) AS p50,
    quantile_cont(tip_amount, 0.9) AS p90, quantile_cont(tip_amount, 0.99) AS p99
FROM ({{clean_yellow_trips}})
WHERE tip_amount >= 0
GROUP BY ALL
