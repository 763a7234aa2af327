SELECT o.id AS order_id, o.product_id, count(r.id) AS review_count, avg(r.rating) AS mean_rating,
    arg_max(r.rating, (r.created_at, r.id)) AS latest_rating
FROM shop_orders o
LEFT JOIN (SELECT * FROM reviews WHERE rating IS NOT NULL) r
    ON r.product_id = o.product_id AND r.created_at < o.created_at
GROUP BY o.id, o.product_id
