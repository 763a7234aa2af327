SELECT source_url, strftime(pickup, '%Y-%m') AS pickup_month,
    coalesce(nullif(regexp_extract(source_url, '\d{4}-\d\d'), ''), 'undated') AS file_month,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_url) AS share
FROM ({{clean_yellow_trips}})
GROUP BY source_url, pickup_month
QUALIFY pickup_month <> file_month
