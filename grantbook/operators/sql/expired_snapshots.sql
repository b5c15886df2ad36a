-- For the default run time and retention.
SELECT * FROM snapshot_headers WHERE capture_date < TIMESTAMP '2024-05-01 02:00:00' - INTERVAL 90 DAY
