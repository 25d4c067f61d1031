SELECT sale.*, false AS is_transferred FROM new_in_files
