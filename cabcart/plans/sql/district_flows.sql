SELECT origin.district AS from_district, destination.district AS to_district,
    count(*) FILTER (is_yellow) AS yellow_count, count(*) FILTER (NOT is_yellow) AS green_count,
    sum(if(tip_amount >= 0 AND NOT isnan(tip_amount), tip_amount, 0)) AS sum_of_tips
FROM (
    SELECT pulocationid, dolocationid, tip_amount, true AS is_yellow FROM yellow_trips
    UNION ALL
    SELECT pulocationid, dolocationid, tip_amount, false FROM green_trips
)
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
GROUP BY ALL
