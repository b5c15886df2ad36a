WITH RECURSIVE names AS (
    SELECT DISTINCT login_key, sid FROM live_logins
), links AS (
    SELECT DISTINCT a.login_key AS a, b.login_key AS b FROM names a JOIN names b USING (sid)
), reached (login_key, other) AS (
    SELECT login_key, login_key FROM names
    UNION
    SELECT login_key, b FROM reached JOIN links ON a = other
)
SELECT server_name, principal_id, login_name, group_key, count(*) OVER (PARTITION BY group_key) AS n_logins,
       count(DISTINCT server_name) OVER (PARTITION BY group_key) AS n_servers
FROM live_logins JOIN (SELECT login_key, min(other) AS group_key FROM reached GROUP BY ALL) USING (login_key)
