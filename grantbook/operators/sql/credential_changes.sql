WITH seen AS (
    SELECT server_name, login_name, snapshot_id, capture_date, max(password_hash) AS secret, max(sid) AS sid,
           count(*) FILTER (is_disabled) > 0 AS is_disabled
    FROM snapshot_users JOIN snapshot_headers USING (snapshot_id) GROUP BY ALL
), compared AS (
    SELECT server_name, login_name, snapshot_id, capture_date, lag(capture_date) OVER in_time AS previous_capture_date,
           [if(secret <> lag(secret) OVER in_time, 'password_changed', NULL),
            if(sid <> lag(sid) OVER in_time, 'sid_changed', NULL),
            if(is_disabled AND NOT lag(is_disabled) OVER in_time, 'disabled', NULL),
            if(NOT is_disabled AND lag(is_disabled) OVER in_time, 'enabled', NULL)] AS changes
    FROM seen
    WINDOW in_time AS (PARTITION BY server_name, login_name ORDER BY capture_date, snapshot_id)
)
SELECT * FROM (SELECT * EXCLUDE (changes), unnest(changes) AS change FROM compared) WHERE change IS NOT NULL
