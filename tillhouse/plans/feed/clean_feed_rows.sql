SELECT file_name, line_no, sale.* FROM valid_feed WHERE NOT is_copy
