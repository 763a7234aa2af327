SELECT source_url, if(source_url LIKE '%yellow%', 'yellow', 'green') AS taxi_type,
    coalesce(nullif(regexp_extract(source_url, '\d{4}-\d\d'), ''), 'undated') AS file_month,
    count(*) AS row_count, coalesce(max(page_count), 0) AS page_count, max(last_seen) AS last_seen
FROM ({{all_pickups}}) delivered
LEFT JOIN ({{trip_file_catalog}}) listed ON href = source_url
GROUP BY source_url
