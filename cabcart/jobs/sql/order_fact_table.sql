SELECT o.id AS order_id, date_trunc('month', o.created_at)::DATE AS order_month, product_id,
    user_id, o.quantity, discount, total, title, category, vendor, state, source,
    p.id IS NOT NULL AS product_known, u.id IS NOT NULL AS user_known
FROM shop_orders o
LEFT JOIN products p ON p.id = o.product_id
LEFT JOIN shop_users u ON u.id = o.user_id
