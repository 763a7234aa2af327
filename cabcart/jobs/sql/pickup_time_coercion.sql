SELECT source_url, lpep_pickup_datetime AS pickup_text,
    CASE
        WHEN pickup IS NOT NULL THEN 'valid'
        WHEN pickup_text IS NULL THEN 'missing'
        ELSE 'unreadable'
    END AS status,
    pickup AS pickup_time, run_id - 1 AS weekday_index, run_id, dayname(pickup) AS day_name
FROM ({{timed_green_trips}})
