SELECT account_id, poll_ts, contract_type, symbol, pos, side, size::DOUBLE AS size,
       position_value::DOUBLE AS position_value, entry_price::DOUBLE AS entry_price
FROM open_rows
