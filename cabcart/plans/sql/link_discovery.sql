SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY place)::INT AS link_no, href
FROM ({{page_links}})
WHERE href LIKE '%yellow%' AND href LIKE '%2025-01%' AND href LIKE '%.parquet'
