-- The longest rule that fits each page's URL. It gives the verdict where pages name no aliases.
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parts AS (
    SELECT page_id, url,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict, url, CAST(NULL AS VARCHAR) AS blocked_via
FROM parts
LEFT JOIN rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
