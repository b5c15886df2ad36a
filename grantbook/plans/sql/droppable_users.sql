SELECT DISTINCT server_name, database_name, name,
       format($$exec sp_revokedbaccess '{}'$$, replace(name, '''', '''''')) AS statement
FROM users_with_certificates
WHERE principal_id >= 5 AND NOT owns_certificate
