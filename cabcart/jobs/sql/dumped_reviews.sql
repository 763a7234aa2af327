-- Every well-formed review statement that has an id.
SELECT line_id, id, cell['created_at']::TIMESTAMP AS created_at, cell['reviewer'] AS reviewer,
    cell['product_id']::BIGINT AS product_id, cell['rating']::INT AS rating, cell['body'] AS body
FROM ({{dump_statements}})
WHERE table_name = 'reviews' AND id IS NOT NULL
