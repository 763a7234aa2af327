SELECT p.id, p.title, count(*) AS order_count, p.rating
FROM shop_orders o JOIN products p ON p.id = o.product_id
WHERE p.rating >= 4
GROUP BY ALL
ORDER BY p.rating DESC
