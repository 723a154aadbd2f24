SELECT * EXCLUDE (received_at) FROM upload_lines
