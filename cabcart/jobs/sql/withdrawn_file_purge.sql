SELECT source_url, href IS NULL AS withdrawn, count(*) AS rows_before, count(href) AS rows_after,
    sum(total_amount) FILTER (href IS NOT NULL) AS total_sum
FROM ({{clean_yellow_trips}})
LEFT JOIN (SELECT DISTINCT href FROM ({{page_links}})) ON href = source_url
GROUP BY source_url, href
