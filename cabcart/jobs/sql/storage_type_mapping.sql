SELECT vendorid, lpep_pickup_datetime, store_and_fwd_flag::VARCHAR AS store_and_fwd_flag,
    rate_code::BIGINT AS rate_code, nullif(passenger_count::DOUBLE, 'NaN') AS passenger_count,
    nullif(tip_amount, 'NaN') AS tip_amount, nullif(ehail_fee, 'NaN') AS ehail_fee
FROM green_trips
