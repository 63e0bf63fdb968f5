SELECT * EXCLUDE (is_valid) FROM {export_lines}
QUALIFY bool_and(is_valid) OVER (PARTITION BY export_id)
