SELECT id, birth_date
FROM ({{users_with_birthday}})
WHERE birth_date IS NOT NULL AND birthday IS NULL
