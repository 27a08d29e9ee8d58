SELECT * FROM platform_users
