SELECT * FROM current_snapshots JOIN distinct_grants USING (snapshot_id)
