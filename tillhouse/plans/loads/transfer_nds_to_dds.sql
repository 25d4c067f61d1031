SELECT *, false AS is_new FROM named_facts
UNION ALL
SELECT sale.*, true FROM new_facts
