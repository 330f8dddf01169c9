SELECT account_id, symbol, cross_seq, side, exec_qty, exec_value, exec_fee, closed_size, exec_ts FROM inverse_trades
