SELECT pulocationid, dolocationid, count(*) AS trip_count,
    dense_rank() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC)::INT AS route_rank,
    avg(total_amount) AS mean_total
FROM ({{clean_yellow_trips}})
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY route_rank <= 3
