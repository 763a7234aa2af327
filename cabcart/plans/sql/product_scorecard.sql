SELECT p.id AS product_id, p.title, sales.*, opinions.*
FROM products p,
    LATERAL (
        SELECT count(*) AS order_count, count(DISTINCT user_id) AS buyer_count,
            count(discount) AS discount_count,
            coalesce(sum(nullif(total, 'NaN')), 0) AS total_sales
        FROM shop_orders o
        WHERE o.product_id = p.id
    ) sales,
    LATERAL (
        SELECT count(*) AS review_count, count(*) FILTER (r.rating <= 3) AS low_review_count,
            avg(r.rating) AS mean_rating
        FROM reviews r
        WHERE r.product_id = p.id
    ) opinions
