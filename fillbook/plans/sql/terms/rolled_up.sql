-- All trades but the linear fills that close a position.
SELECT * FROM all_trades WHERE contract_type != 'usdt_perp' OR closed_size = 0
