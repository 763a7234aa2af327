WITH changes AS (
    SELECT id, list_reduce(list(cell ORDER BY line_id), lambda a, b: map_concat(a, b)) AS cell
    FROM ({{dump_statements}})
    WHERE table_name = 'products' AND id IS NOT NULL
    GROUP BY id
),
merged AS (
    SELECT coalesce(p.id, c.id) AS id,
        if(
            map_contains(cell, 'created_at'), cell['created_at']::TIMESTAMP, created_at
        ) AS created_at,
        if(map_contains(cell, 'category'), cell['category'], category) AS category,
        if(map_contains(cell, 'ean'), cell['ean'], ean) AS ean,
        if(map_contains(cell, 'price'), cell['price']::DOUBLE, price) AS price,
        if(
            map_contains(cell, 'quantity'), cell['quantity']::INT, if(p.id IS NULL, 5000, quantity)
        ) AS quantity,
        if(map_contains(cell, 'rating'), cell['rating']::DOUBLE, rating) AS rating,
        if(map_contains(cell, 'title'), cell['title'], title) AS title,
        if(map_contains(cell, 'vendor'), cell['vendor'], vendor) AS vendor
    FROM products p FULL JOIN changes c ON c.id = p.id
)
SELECT m.*, CASE
        WHEN p.id IS NULL THEN 'inserted'
        WHEN m IS NOT DISTINCT FROM p THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM merged m LEFT JOIN products p ON p.id = m.id
