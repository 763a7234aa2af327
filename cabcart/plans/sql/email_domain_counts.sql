SELECT nullif(regexp_extract(cleaned, '@([^@]*)$', 1), '') AS domain, count(*) AS user_count,
    count(DISTINCT nullif(cleaned, '')) AS address_count
FROM (
    SELECT translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS cleaned
    FROM shop_users
)
GROUP BY ALL
