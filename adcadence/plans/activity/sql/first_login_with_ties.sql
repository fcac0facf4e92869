SELECT user_id, country, login_at AS first_login
FROM logins
WHERE user_id IS NOT NULL
QUALIFY login_at = min(login_at) OVER (PARTITION BY user_id)
