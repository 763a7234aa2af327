SELECT p.category, sum(o.total) AS total_sales, count(*) AS order_count
FROM shop_orders o JOIN products p ON p.id = o.product_id
GROUP BY ALL
ORDER BY total_sales DESC NULLS FIRST
