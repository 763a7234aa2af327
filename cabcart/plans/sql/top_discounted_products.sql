SELECT p.id AS product_id, p.title, count(o.discount) AS discount_count
FROM shop_orders o JOIN products p ON p.id = o.product_id
GROUP BY ALL
ORDER BY discount_count DESC, p.id
LIMIT 10
