WITH derived AS (
    SELECT sale_id,
        (unit_price::DECIMAL(24, 2) * quantity * 0.05)::DECIMAL(24, 4) AS tax,
        (unit_price::DECIMAL(24, 2) * quantity * 1.05)::DECIMAL(24, 4) AS gross,
        round(gross * 0.9524, 2)::DECIMAL(22, 2) AS cost,
        (gross - cost)::DECIMAL(24, 4) AS income,
        round((income * 1000000000)::HUGEINT // nullif(gross * 10000, 0)::HUGEINT * 0.001, 2)
            ::DECIMAL(5, 2) AS margin
    FROM nds_sales
)
SELECT sale_id, tax AS tax_5_percent, gross AS total, cost AS cost_of_goods_sold,
    income AS gross_income, margin AS gross_margin_percentage,
    concat_ws(',',
        if(round(tax, 2) <> s.tax_5_percent, 'tax_5_percent', NULL),
        if(round(gross, 2) <> s.total, 'total', NULL),
        if(cost <> s.cost_of_goods_sold, 'cost_of_goods_sold', NULL),
        if(round(income, 2) <> s.gross_income, 'gross_income', NULL),
        if(margin <> s.gross_margin_percentage, 'gross_margin_percentage', NULL)
    ) AS mismatches
FROM derived JOIN nds_sales s USING (sale_id)
