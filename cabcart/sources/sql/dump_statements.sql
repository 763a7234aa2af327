-- The well-formed statements, each with a map from its listed columns to their values as text.
WITH pieces AS (
    SELECT line_id, regexp_extract(
        line_text,
        '(?s)^INSERT INTO (products|reviews) *\(([^()]*)\) *VALUES *\((.*)\) *; *$',
        ['table_name', 'names', 'tokens']
    ) AS piece
    FROM dump_lines
),
lists AS (
    SELECT line_id, piece.table_name, string_split(piece.names, ',') AS names,
        regexp_extract_all(piece.tokens, '''(?:[^'']|'''')*''|[^ ,'']+') AS tokens
    FROM pieces
    WHERE regexp_full_match(piece.tokens || ',', '( *(''([^'']|'''')*''|[^ ,'']+) *,)+')
),
cells AS (
    SELECT line_id, table_name, trim(unnest(names), ' ') AS name, unnest(tokens) AS token
    FROM lists
    WHERE len(names) = len(tokens)
),
judged AS (
    SELECT *,
        CASE
            WHEN token LIKE '''%' THEN replace(token[2:-2], '''''', '''')
            ELSE nullif(token, 'NULL')
        END AS value,
        name IN ('id', 'created_at', 'rating') OR CASE table_name
            WHEN 'products' THEN name IN ('category', 'ean', 'price', 'quantity', 'title', 'vendor')
            ELSE name IN ('reviewer', 'product_id', 'body')
        END AS known,
        CASE
            WHEN token = 'NULL' THEN true
            WHEN name IN ('id', 'product_id')
                THEN token SIMILAR TO '[+-]?\d+' AND try_cast(token AS BIGINT) IS NOT NULL
            WHEN name = 'quantity' OR (name = 'rating' AND table_name = 'reviews')
                THEN token SIMILAR TO '[+-]?\d+' AND try_cast(token AS INT) IS NOT NULL
            WHEN name IN ('price', 'rating') THEN token SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
            WHEN name = 'created_at'
                THEN token SIMILAR TO '''\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?'''
                    AND try_cast(token[2:-2] AS TIMESTAMP) IS NOT NULL
            ELSE token LIKE '''%' OR (name = 'ean' AND token SIMILAR TO '\d+')
        END AS fits
    FROM cells
),
accepted AS MATERIALIZED (
    SELECT line_id, table_name, list((name, value)) AS entries
    FROM judged
    GROUP BY line_id, table_name
    HAVING bool_and(known AND fits) AND count(DISTINCT name) = count(*)
)
SELECT line_id, table_name, map_from_entries(entries) AS cell, cell['id']::BIGINT AS id
FROM accepted
