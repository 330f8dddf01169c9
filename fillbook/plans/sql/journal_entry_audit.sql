SELECT p.account_id, p.page_id, p.asset, p.side, p.entry_date, p.entry_price, count(t.account_id) AS trades,
       min(t.entry_price) AS lowest_price, max(t.entry_price) AS highest_price,
       CASE WHEN count(t.account_id) = 0 THEN 'no_trade'
            WHEN bool_or(t.entry_price IS NOT DISTINCT FROM p.entry_price) THEN 'confirmed'
            ELSE 'price_differs' END AS status
FROM current_pages p
LEFT JOIN stored_trades t
    ON t.opening AND t.account_id = p.account_id AND t.instrument = p.asset AND t.label = p.side
   AND @entry_date(t.trade_ts) = left(p.entry_date, 19)
WHERE p.asset IS NOT NULL AND p.side IS NOT NULL AND p.entry_date IS NOT NULL
GROUP BY p.account_id, p.page_id, p.asset, p.side, p.entry_date, p.entry_price
