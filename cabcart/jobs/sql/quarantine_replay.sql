SELECT source_url, vendorid, pulocationid, nullif(tip_amount, 'NaN') AS tip_amount,
    CASE
        WHEN pickup IS NOT NULL THEN 'loaded'
        WHEN replayed IS NOT NULL THEN 'recovered'
        ELSE 'quarantined'
    END AS outcome,
    coalesce(pickup, replayed) AS pickup_time, isodow(pickup_time)::INT AS run_id
FROM (
    SELECT *, trim(lpep_pickup_datetime, ' ') AS text,
        CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d')
            THEN try_strptime(text, '%m/%d/%Y %H:%M')
        END AS replayed
    FROM ({{timed_green_trips}})
)
