SELECT pulocationid, dolocationid, count(*) AS trip_estimate,
    sum(count(*)) OVER ()::BIGINT AS all_trips
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY trip_estimate * 1000 >= all_trips
