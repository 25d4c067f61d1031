SELECT sale.*, is_transferred, false AS is_new FROM named_sales
UNION ALL
SELECT sale.*, false, true FROM new_in_feed
