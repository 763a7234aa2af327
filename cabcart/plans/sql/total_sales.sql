SELECT sum(total) AS total_sales FROM shop_orders
