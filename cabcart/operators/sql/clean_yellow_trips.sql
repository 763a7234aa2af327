-- The yellow trips as a load keeps them.
SELECT * REPLACE (
        nullif(tip_amount, 'NaN') AS tip_amount,
        nullif(total_amount, 'NaN') AS total_amount,
        nullif(airport_fee, 'NaN') AS airport_fee
    ),
    tpep_pickup_datetime AS pickup,
    isodow(tpep_pickup_datetime)::INT AS run_id
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
