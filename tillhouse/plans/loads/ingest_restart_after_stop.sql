SELECT sale.branch, count(*) AS sale_count, count(*) AS invoice_count, count(*) AS id_count,
    count(*) FILTER (is_new) AS new_count, sum(sale.total)::DECIMAL(20, 2) AS total_sum
FROM (SELECT sale, false AS is_new FROM named_sales UNION ALL SELECT sale, true FROM new_in_feed)
GROUP BY ALL
