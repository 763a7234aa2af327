SELECT min(id) AS first_id, user_id, product_id, created_at, count(*) AS copies,
    total * (count(*) - 1) AS overstated
FROM shop_orders
GROUP BY created_at, user_id, product_id, discount, quantity, subtotal, tax, total
HAVING count(*) > 1
