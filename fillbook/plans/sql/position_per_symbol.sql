SELECT account_id, poll_ts, contract_type, symbol, side, size, position_value, entry_price
FROM scan_positions
WHERE symbol IS NOT NULL AND position_value > 0
QUALIFY row_number() OVER (
    PARTITION BY account_id, poll_ts, contract_type, symbol ORDER BY page DESC, response_id DESC, pos DESC) = 1
