WITH trips AS MATERIALIZED (
    SELECT row_number() OVER () AS trip, urls
    FROM (
        SELECT * EXCLUDE source_url, list(DISTINCT source_url) AS urls
        FROM yellow_trips GROUP BY ALL
    )
),
held AS (SELECT trip, unnest(urls) AS source_url, len(urls) AS holders FROM trips),
files AS (
    SELECT source_url, count(*) AS size, count_if(holders = 1) / count(*) AS own_share
    FROM held GROUP BY source_url
),
credited AS (
    SELECT source_url, size, first(source_url) OVER most_original AS original_url,
        first(size) OVER most_original AS original_size
    FROM held JOIN files USING (source_url)
    WINDOW most_original AS (PARTITION BY trip ORDER BY own_share DESC, source_url)
)
SELECT source_url, original_url, count(*) AS trip_count, count(*) / size AS share,
    count(*) / original_size AS original_share
FROM credited
WHERE source_url <> original_url
GROUP BY source_url, original_url, size, original_size
