SELECT account_id, contract_type, instrument, trade_ref, side, trade_ts, @entry_date(trade_ts) AS entry_date
FROM all_trades
WHERE poll_ts IS NULL
