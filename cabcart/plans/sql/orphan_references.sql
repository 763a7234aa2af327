SELECT relation, missing_id, count(*) AS row_count, min(id) AS first_row_id
FROM (
    SELECT 'order_product' AS relation, product_id AS missing_id, id
    FROM shop_orders o ANTI JOIN products p ON p.id = o.product_id
    UNION ALL
    SELECT 'order_user', user_id, id FROM shop_orders o ANTI JOIN shop_users u ON u.id = o.user_id
    UNION ALL
    SELECT 'review_product', product_id, id
    FROM reviews r ANTI JOIN products p ON p.id = r.product_id
)
GROUP BY ALL
