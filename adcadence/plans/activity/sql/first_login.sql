SELECT user_id, country, login_at AS first_login
FROM logins
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY login_at, country) = 1
