SELECT account_id, contract_type, instrument, trade_ref, side, trade_ts, price, quantity, fee, fills
FROM stored_trades
WHERE contract_type = 'spot'
