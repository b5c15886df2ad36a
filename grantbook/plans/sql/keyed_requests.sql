SELECT *, lower(rtrim(database_name, ' ')) AS database_key, lower(rtrim(user_name, ' ')) AS user_key
FROM access_requests
