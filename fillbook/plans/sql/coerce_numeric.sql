SELECT contract_type, account_id, fill_id, f.price::DOUBLE AS price, f.quantity::DOUBLE AS quantity,
       f.exec_value::DOUBLE AS exec_value, f.fee::DOUBLE AS fee, f.closed_size::DOUBLE AS closed_size,
       [sent FOR sent IN [
           if(f.closed_size IS NULL, 'closed_size=' || s.closed_size, NULL),
           if(f.fee IS NULL, 'exec_fee=' || s.exec_fee, NULL),
           if(f.price IS NULL, 'exec_price=' || s.exec_price, NULL),
           if(f.quantity IS NULL, 'exec_qty=' || s.exec_qty, NULL),
           if(f.exec_value IS NULL, 'exec_value=' || s.exec_value, NULL)] IF sent IS NOT NULL] AS unparsed
FROM stored_fills f
JOIN sent_fills s USING (contract_type, account_id, fill_id)
WHERE contract_type != 'spot'
