SELECT category, coalesce(month, 'all') AS period, count(*) AS order_count,
    count(DISTINCT user_id) AS buyers
FROM (
    SELECT category, strftime(o.created_at, '%Y-%m') AS month, user_id
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.created_at IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY category, ROLLUP (month)
