WITH months AS (
    SELECT category, date_trunc('month', o.created_at)::DATE AS order_month,
        count(*) AS order_count, coalesce(sum(nullif(total, 'NaN')), 0) AS total_sales
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.created_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, earlier.total_sales AS previous_sales,
    sum(m.total_sales) OVER (
        PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month
    ) AS year_to_date
FROM months m
LEFT JOIN months earlier ON earlier.category IS NOT DISTINCT FROM m.category
    AND earlier.order_month = m.order_month - INTERVAL 1 MONTH
