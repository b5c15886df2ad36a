SELECT server_name, lower(rtrim(database_name, ' ')) AS database_key, lower(rtrim(name, ' ')) AS name_key, sid
FROM sys_principals
