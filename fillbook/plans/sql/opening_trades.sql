SELECT * EXCLUDE (opening) FROM derivative_trades WHERE opening
