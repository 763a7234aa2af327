WITH stored AS (
    SELECT 'products' AS table_name, id FROM products UNION ALL SELECT 'reviews', id FROM reviews
)
SELECT d.table_name, d.id, count(*) AS line_count, min(line_id) AS first_line_id,
    count(s.id) > 0 AS already_stored
FROM ({{dump_statements}}) d
LEFT JOIN stored s ON s.table_name = d.table_name AND s.id = d.id
GROUP BY d.table_name, d.id
HAVING d.id IS NULL OR line_count > 1 OR already_stored
