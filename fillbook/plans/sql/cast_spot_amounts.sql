SELECT contract_type, account_id, fill_id, price::DOUBLE AS price, quantity::DOUBLE AS quantity, fee::DOUBLE AS fee
FROM stored_fills
WHERE contract_type = 'spot' AND price IS NOT NULL AND quantity IS NOT NULL AND fee IS NOT NULL
