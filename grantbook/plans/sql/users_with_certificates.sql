SELECT *, EXISTS (
           SELECT 1 FROM sys_securables c
           WHERE c.kind = 'CERTIFICATE' AND c.server_name = p.server_name AND c.database_name = p.database_name
             AND c.principal_id = p.principal_id) AS owns_certificate
FROM sys_principals p
WHERE database_name IS NOT NULL AND type <> 'R'
