SELECT file_name, line_no, field_name, raw_value
FROM valid_feed JOIN feed_cells USING (file_name, line_no)
WHERE NOT CASE field_name
    WHEN 'invoice_id' THEN regexp_full_match(invoice_id, '\d{3}-\d\d-\d{4}')
        AND invoice_id[:3] >= '001' AND invoice_id[5:6] >= '10' AND invoice_id[8:] >= '1000'
    WHEN 'unit_price' THEN unit_price BETWEEN 10 AND 100
    WHEN 'quantity' THEN quantity BETWEEN 1 AND 10
    WHEN 'rating' THEN rating BETWEEN 4 AND 10
    WHEN 'sale_time' THEN sale_time::TIME BETWEEN TIME '06:00:00' AND TIME '23:55:00'
END
