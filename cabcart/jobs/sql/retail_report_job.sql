SELECT 'order_count' AS report, count(*) AS row_count FROM ({{order_count}})
UNION ALL SELECT 'total_sales', count(*) FROM ({{total_sales}})
UNION ALL SELECT 'top_discounted_products', count(*) FROM ({{top_discounted_products}})
UNION ALL SELECT 'category_sales', count(*) FROM ({{category_sales}})
UNION ALL SELECT 'high_rated_product_orders', count(*) FROM ({{high_rated_product_orders}})
UNION ALL SELECT 'low_rated_category_reviews', count(*) FROM ({{low_rated_category_reviews}})
UNION ALL SELECT 'distinct_user_sources', count(*) FROM ({{distinct_user_sources}})
UNION ALL SELECT 'email_match_count', count(*) FROM ({{email_match_count}})
UNION ALL SELECT 'products_in_price_range', count(*) FROM ({{products_in_price_range}})
UNION ALL SELECT 'users_born_after', count(*) FROM ({{users_born_after}})
UNION ALL SELECT 'duplicate_product_titles', count(*) FROM ({{products_sharing_a_title}})
