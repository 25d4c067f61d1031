SELECT sale.*, 'backlog' AS origin FROM new_facts
UNION ALL
SELECT sale.*, 'feed' FROM new_in_files ANTI JOIN fact_sales USING (invoice_id)
