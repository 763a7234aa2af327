SELECT id, created_at, total, subtotal + tax - coalesce(discount, 0) AS expected_total,
    total - expected_total AS difference
FROM shop_orders
WHERE abs(difference) > 0.015 AND NOT isnan(difference)
