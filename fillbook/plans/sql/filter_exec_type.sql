SELECT contract_type, account_id, fill_id, instrument, side, price::DOUBLE AS price, quantity::DOUBLE AS quantity,
       fill_ts
FROM stored_fills
WHERE contract_type = 'inverse' AND exec_type = 'Trade'
