SELECT href, if(href LIKE '%yellow%', 'yellow', 'green') AS taxi_type,
    coalesce(nullif(regexp_extract(href, '\d{4}-\d\d'), ''), 'undated') AS file_month,
    count(DISTINCT listing_id) AS page_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM ({{page_links}})
WHERE href LIKE '%.parquet'
GROUP BY href
