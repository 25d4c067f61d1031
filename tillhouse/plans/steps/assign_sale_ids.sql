SELECT invoice_id, file_name, line_no,
    (SELECT coalesce(max(sale_id), 0) FROM nds_sales)
        + row_number() OVER (ORDER BY file_name, line_no) AS sale_id
FROM new_in_feed
