WITH runs AS (
    SELECT taxi_type, unnest([1, 2, 3, 4, 5, 6, 7, NULL]) AS run_id
    FROM (VALUES ('yellow'), ('green')) t(taxi_type)
)
SELECT runs.taxi_type, run_id, count(source_url) AS rows_read, count(pickup) AS rows_loaded
FROM runs
LEFT JOIN ({{all_pickups}}) trips
    ON trips.taxi_type = runs.taxi_type AND isodow(pickup) IS NOT DISTINCT FROM run_id
GROUP BY ALL
