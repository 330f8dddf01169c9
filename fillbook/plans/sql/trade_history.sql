SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY rank_ts DESC, contract_type, instrument, trade_ref, side)
           AS recency,
       contract_type, instrument, trade_ref, side, price, quantity, fee, trade_ts, rank_ts
FROM stored_trades
