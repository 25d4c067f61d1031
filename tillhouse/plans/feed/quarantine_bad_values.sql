SELECT file_name, line_no, field_name, reason, raw_value FROM feed_cells WHERE reason IS NOT NULL
