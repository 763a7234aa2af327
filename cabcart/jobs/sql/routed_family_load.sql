SELECT taxi_type,
    coalesce(nullif(regexp_extract(source_url, '\d{4}-\d\d'), ''), 'undated') AS file_month,
    isodow(pickup)::INT AS run_id, count(*) AS trip_count,
    min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM ({{all_pickups}})
WHERE pickup IS NOT NULL
GROUP BY ALL
