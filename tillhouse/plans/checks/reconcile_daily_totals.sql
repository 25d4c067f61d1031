SELECT sale_date,
    count(*) FILTER (in_nds) AS nds_count,
    count(*) FILTER (NOT in_nds) AS dds_count,
    sum(if(in_nds, total, 0))::DECIMAL(20, 2) AS nds_total,
    sum(if(in_nds, 0, total))::DECIMAL(20, 2) AS dds_total,
    sum(if(in_nds, gross_income, 0))::DECIMAL(20, 2) AS nds_income,
    sum(if(in_nds, 0, gross_income))::DECIMAL(20, 2) AS dds_income,
    nds_count = dds_count AND nds_total = dds_total AND nds_income = dds_income AS balanced
FROM (
    SELECT sale_date, total, gross_income, true AS in_nds FROM nds_sales WHERE is_transferred
    UNION ALL SELECT sale_date, total, gross_income, false FROM named_facts
)
GROUP BY sale_date
