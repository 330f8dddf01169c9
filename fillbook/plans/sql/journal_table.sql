SELECT account_id, page_id, created_ts, title AS name, asset, entry_price, entry_date, side, market, exchange
FROM current_pages
