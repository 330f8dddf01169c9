SELECT DISTINCT pnl_id, account_id, contract_type, symbol, order_id, side, closed_size::DOUBLE AS closed_size,
       avg_entry_price::DOUBLE AS avg_entry_price, avg_exit_price::DOUBLE AS avg_exit_price, pnl::DOUBLE AS pnl,
       leverage, closed_ts
FROM closed_pnl
WHERE symbol IN ('ZORVUSD', 'QUAMUSD', 'ZORVUSDT')
