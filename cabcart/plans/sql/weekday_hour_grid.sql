WITH grid AS (
    SELECT taxi_type, unnest(range(168)) AS slot FROM (VALUES ('yellow'), ('green')) t(taxi_type)
),
pickups AS (
    SELECT taxi_type, dayofweek(pickup) * 24 + hour(pickup) AS slot, pickup FROM ({{all_pickups}})
)
SELECT taxi_type, (slot // 24)::INT AS day_of_week, (slot % 24)::INT AS pickup_hour,
    count(pickup) AS trip_count,
    trip_count / nullif(sum(trip_count) OVER (PARTITION BY taxi_type, slot // 24), 0)
        AS share_of_day
FROM grid LEFT JOIN pickups USING (taxi_type, slot)
GROUP BY taxi_type, slot
