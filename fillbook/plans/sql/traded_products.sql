SELECT DISTINCT account_id, instrument AS product_id FROM filter_side
