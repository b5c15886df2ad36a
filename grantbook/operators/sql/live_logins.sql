SELECT server_name, principal_id, name AS login_name, lower(rtrim(name, ' ')) AS login_key, type, sid, is_disabled
FROM distinct_principals
WHERE database_name IS NULL AND type <> 'R'
