SELECT account_id, contract_type, instrument, trade_ref, side, trade_ts, label
FROM all_trades
WHERE poll_ts IS NULL
