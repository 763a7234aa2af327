SELECT name, email, address, birthday AS birth_date
FROM ({{users_with_birthday}})
WHERE birthday >= DATE '1998-01-01'
