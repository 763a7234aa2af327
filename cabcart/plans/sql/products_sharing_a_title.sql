-- The report of duplicate titles without row_num, whose order within a title is free.
SELECT id, created_at, title, category, vendor, count(*) OVER (PARTITION BY title) AS title_count
FROM products
QUALIFY title_count > 1
