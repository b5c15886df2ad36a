SELECT server_name, name AS user_name, min(if(owns_certificate, 'certificate_owner', 'system_user')) AS reason
FROM users_with_certificates
WHERE principal_id < 5 OR owns_certificate
GROUP BY ALL
