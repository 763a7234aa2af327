SELECT * EXCLUDE line_id
FROM ({{dumped_reviews}})
QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
