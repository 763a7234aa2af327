SELECT *, dense_rank() OVER (
        PARTITION BY category, order_year ORDER BY order_count DESC
    )::INT AS product_rank
FROM (
    SELECT year(o.created_at)::INT AS order_year, product_id, category, title,
        count(*) AS order_count
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.created_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 5
