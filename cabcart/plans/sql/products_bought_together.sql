WITH bought AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS users
    FROM shop_orders
    WHERE user_id IS NOT NULL AND product_id IN (SELECT id FROM products)
    GROUP BY user_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_users,
    a.users AS users_a, b.users AS users_b,
    count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.users * b.users) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.users, b.users
HAVING count(*) >= 3
