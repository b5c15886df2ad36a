SELECT DISTINCT snapshot_id, user_name, class_desc, state, permission_name, schema_name, object_name, column_name
FROM snapshot_permissions
