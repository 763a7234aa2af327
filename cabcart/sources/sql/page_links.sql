-- The href of every anchor, with its place on the page. Of the entities, only &amp; is decoded.
SELECT listing_id, fetched_at, place,
    replace(regexp_replace(value, '^["'']|["'']$', '', 'g'), '&amp;', '&') AS href
FROM (
    SELECT listing_id, fetched_at, generate_subscripts(tags, 1) AS place,
        regexp_extract(unnest(tags), '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS value
    FROM (
        SELECT listing_id, fetched_at, regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
            '(?i)<a\s(?:[^>"'']|"[^"]*"|''[^'']*'')*>'
        ) AS tags
        FROM listing_pages
    )
)
