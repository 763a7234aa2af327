SELECT column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT nullif(value, 'NaN')) AS distinct_count,
    min(nullif(value, 'NaN')) AS min_value,
    max(nullif(value, 'NaN')) AS max_value
FROM (
    SELECT COLUMNS(* EXCLUDE (
        tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, source_url
    ))::DOUBLE
    FROM yellow_trips
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
