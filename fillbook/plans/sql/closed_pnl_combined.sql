SELECT DISTINCT pnl_id, account_id, contract_type, symbol, order_id, side, closed_size::DOUBLE AS closed_size,
       pnl::DOUBLE AS pnl, closed_ts
FROM closed_pnl
SEMI JOIN (SELECT * FROM open_rows WHERE newest) USING (account_id, contract_type, symbol)
