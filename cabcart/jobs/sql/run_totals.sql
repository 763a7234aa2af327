SELECT run_id, count(*) AS trip_count, sum(total_amount) AS total_sum
FROM ({{clean_yellow_trips}})
GROUP BY run_id
