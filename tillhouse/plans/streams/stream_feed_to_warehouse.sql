SELECT sale.* FROM first_in_feed
