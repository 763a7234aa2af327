SELECT *, 1 AS rank_per_count
FROM ({{trips_per_week_hour}})
QUALIFY trip_count = max(trip_count) OVER (PARTITION BY day_of_week)
