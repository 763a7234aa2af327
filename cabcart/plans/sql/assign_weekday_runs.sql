SELECT taxi_type, isodow(pickup)::INT AS run_id, dayname(pickup) AS day_name,
    count(*) AS trip_count
FROM ({{all_pickups}})
GROUP BY ALL
