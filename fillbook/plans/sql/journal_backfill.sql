SELECT account_id, contract_type, instrument AS asset, trade_ref, coalesce(side, '') AS trade_side, trade_ts,
       entry_price, @entry_date(trade_ts) AS entry_date, label AS side, exchange
FROM stored_trades t
WHERE opening
  AND account_id IN (SELECT account_id FROM journal_replies WHERE complete)
  AND NOT EXISTS (
      SELECT 1 FROM current_pages p
      WHERE p.account_id = t.account_id AND p.asset = t.instrument AND p.side = t.label
        AND starts_with(p.entry_date, @entry_date(t.trade_ts)))
