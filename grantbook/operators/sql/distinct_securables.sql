SELECT DISTINCT * FROM sys_securables
