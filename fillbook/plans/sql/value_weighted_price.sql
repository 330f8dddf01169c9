SELECT account_id, symbol, cross_seq, side, exec_price FROM inverse_trades
