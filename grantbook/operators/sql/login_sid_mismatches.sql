WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY login_key, sid) AS n_alike
    FROM live_logins WHERE type = 'S' AND sid IS NOT NULL
)
SELECT server_name, principal_id, login_name, hex(sid) AS sid_hex,
       first_value(hex(sid)) OVER (PARTITION BY login_key ORDER BY n_alike DESC, hex(sid)) AS usual_sid_hex,
       count(*) OVER (PARTITION BY login_key) AS n_logins
FROM counted
QUALIFY sid_hex <> usual_sid_hex
