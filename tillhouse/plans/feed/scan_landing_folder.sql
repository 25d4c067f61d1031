SELECT file_name, line_no,
    texts[1] AS invoice_id, texts[2] AS branch, texts[3] AS city, texts[4] AS customer_type,
    texts[5] AS gender, texts[6] AS product_line, texts[7] AS unit_price, texts[8] AS quantity,
    texts[9] AS tax_5_percent, texts[10] AS total, texts[11] AS sale_date, texts[12] AS sale_time,
    texts[13] AS payment, texts[14] AS cost_of_goods_sold, texts[15] AS gross_margin_percentage,
    texts[16] AS gross_income, texts[17] AS rating, shape
FROM records SEMI JOIN waiting_files USING (delivery_id)
