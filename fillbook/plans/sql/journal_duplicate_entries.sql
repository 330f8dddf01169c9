SELECT account_id, page_id, first(page_id) OVER (trade ORDER BY created_ts NULLS LAST, page_id) AS kept_page_id,
       count(*) OVER trade AS copies, asset, entry_date
FROM current_pages
WHERE asset IS NOT NULL AND entry_date IS NOT NULL
WINDOW trade AS (PARTITION BY account_id, asset, entry_price, entry_date, side, exchange)
QUALIFY page_id != kept_page_id
