SELECT id, cell['created_at']::TIMESTAMP AS created_at, cell['category'] AS category,
    cell['ean'] AS ean, cell['price']::DOUBLE AS price,
    if(map_contains(cell, 'quantity'), cell['quantity']::INT, 5000) AS quantity,
    cell['rating']::DOUBLE AS rating, cell['title'] AS title, cell['vendor'] AS vendor
FROM ({{dump_statements}})
WHERE table_name = 'products' AND id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
