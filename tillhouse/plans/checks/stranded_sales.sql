SELECT sale_id, invoice_id, sale_date, total,
    concat_ws(',',
        if(branch_name IS NULL, 'branch_id', NULL),
        if(city_name IS NULL, 'city_id', NULL),
        if(customer_type IS NULL, 'customer_id', NULL),
        if(product_line_name IS NULL, 'product_line_id', NULL),
        if(payment_type IS NULL, 'payment_id', NULL),
        if(is_transferred IS NULL, 'is_transferred', NULL)
    ) AS blocked_by
FROM named_sales WHERE is_transferred IS NULL OR NOT (is_transferred OR found)
