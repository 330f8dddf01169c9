SELECT account_id, instrument AS symbol, trade_ref AS cross_seq, side, price AS exec_price, quantity AS exec_qty,
       exec_value, fee AS exec_fee, closed_size, trade_ts AS exec_ts, rank_ts AS last_exec_ts, fills, updated_ts
FROM stored_trades
WHERE contract_type = 'inverse'
