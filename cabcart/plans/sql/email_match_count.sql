SELECT count(*) AS total_user_gmail FROM shop_users WHERE contains(email, 'gmail.com')
