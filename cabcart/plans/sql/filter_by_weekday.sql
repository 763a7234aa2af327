SELECT * EXCLUDE pickup REPLACE (pickup AS lpep_pickup_datetime)
FROM ({{timed_green_trips}})
WHERE dayname(pickup) = 'Monday'
