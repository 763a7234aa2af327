-- All users, with their birth date as a date, or null if it is no real one.
SELECT *, CASE WHEN trim(birth_date, ' ') SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(birth_date AS DATE)
    END AS birthday
FROM shop_users
