SELECT sale.* FROM new_facts
