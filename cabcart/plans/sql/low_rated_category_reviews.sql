SELECT r.created_at, r.body, r.rating, p.category AS product_category
FROM products p
JOIN reviews r ON r.product_id = p.id AND r.rating <= 3
JOIN shop_orders o ON o.product_id = p.id
WHERE p.category = 'Doohickey'
ORDER BY r.created_at DESC NULLS FIRST
