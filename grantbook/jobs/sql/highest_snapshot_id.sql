SELECT coalesce(max(snapshot_id), 0) AS highest_id
FROM (SELECT snapshot_id FROM snapshot_headers UNION ALL SELECT snapshot_id FROM fact_rows)
