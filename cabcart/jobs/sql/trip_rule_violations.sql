SELECT source_url, count(*) AS row_count, sum(COLUMNS(* EXCLUDE source_url)::INT)::BIGINT
FROM (
    SELECT source_url,
        tpep_pickup_datetime IS NULL AS no_pickup,
        (
            tpep_dropoff_datetime <= tpep_pickup_datetime
            OR tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR
        ) IS TRUE AS bad_duration,
        tip_amount IS NULL OR isnan(tip_amount) OR tip_amount < 0 AS bad_tip,
        trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 AS bad_distance,
        vendorid IS NULL OR pulocationid IS NULL OR payment_type IS NULL AS no_key,
        NOT (no_pickup OR bad_duration OR bad_tip OR bad_distance OR no_key) AS passed
    FROM yellow_trips
)
GROUP BY source_url
