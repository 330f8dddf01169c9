SELECT account_id, poll_ts, contract_type, instrument AS symbol, trade_ref, side, price,
       quantity::DOUBLE AS quantity, exec_value::DOUBLE AS exec_value, fee::DOUBLE AS fee, trade_ts
FROM candidates
WHERE contract_type != 'spot'
