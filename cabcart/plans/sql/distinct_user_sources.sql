SELECT count(DISTINCT source) AS distinct_source FROM shop_users
