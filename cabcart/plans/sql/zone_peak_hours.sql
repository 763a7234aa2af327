SELECT pulocationid, day_of_week, pickup_hour, zone_name, trip_count,
    trip_count / sum(trip_count) OVER zone_day AS share_of_day
FROM (
    SELECT pulocationid, dayofweek(pickup)::INT AS day_of_week, hour(pickup)::INT AS pickup_hour,
        count(*) AS trip_count
    FROM ({{clean_yellow_trips}})
    GROUP BY ALL
) LEFT JOIN taxi_zones ON locationid = pulocationid
WINDOW zone_day AS (PARTITION BY pulocationid, day_of_week)
QUALIFY trip_count = max(trip_count) OVER zone_day
