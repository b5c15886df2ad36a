SELECT DISTINCT * FROM sys_principals
