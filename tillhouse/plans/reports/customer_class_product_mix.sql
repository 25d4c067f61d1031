SELECT customer_type, gender, product_line, count(*) AS sale_count,
    sum(total)::DECIMAL(20, 2) AS total_sum,
    sale_count / sum(count(*)) OVER (PARTITION BY customer_type, gender) AS class_share,
    class_share / (sum(count(*)) OVER (PARTITION BY product_line) / sum(count(*)) OVER ()) AS lift
FROM named_facts WHERE customer_type IS NOT NULL AND product_line IS NOT NULL
GROUP BY customer_type, gender, product_line
