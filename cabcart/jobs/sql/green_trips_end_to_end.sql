WITH trips AS (
    SELECT * REPLACE (nullif(tip_amount, 'NaN') AS tip_amount)
    FROM ({{timed_green_trips}})
    WHERE pickup IS NOT NULL AND source_url IN (
        SELECT href
        FROM ({{page_links}})
        WHERE href LIKE '%green%' AND href LIKE '%2025-01%' AND href LIKE '%.parquet'
    )
)
{{stacked_marts}}
