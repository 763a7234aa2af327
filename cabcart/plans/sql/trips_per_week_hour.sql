SELECT dayofweek(pickup)::INT AS day_of_week, hour(pickup)::INT AS pickup_hour,
    count(*) AS trip_count
FROM ({{clean_yellow_trips}})
GROUP BY ALL
