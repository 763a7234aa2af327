-- All green trips, with their pickup as a time and its run; both null if the text is unusable.
SELECT *, isodow(pickup)::INT AS run_id
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(
                trim(lpep_pickup_datetime, ' '),
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?'
            )
            THEN try_cast(trim(lpep_pickup_datetime, ' Z') AS TIMESTAMP)
        END AS pickup
    FROM green_trips
)
