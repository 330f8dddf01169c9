SELECT account_id, contract_type, instrument, trade_ref, side, trade_ts, price, entry_price
FROM all_trades
WHERE poll_ts IS NULL
