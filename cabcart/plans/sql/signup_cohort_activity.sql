WITH members AS (
    SELECT id, source, date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY source, cohort_month) AS cohort_size
    FROM shop_users
)
SELECT source, cohort_month, date_diff('month', cohort_month, o.created_at)::INT AS months_since,
    cohort_size, count(DISTINCT user_id) AS active_users, count(*) AS order_count,
    count(DISTINCT user_id) / cohort_size AS active_share
FROM members m JOIN shop_orders o ON o.user_id = m.id
WHERE o.created_at >= cohort_month
GROUP BY source, cohort_month, months_since, cohort_size
