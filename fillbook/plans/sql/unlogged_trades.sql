SELECT account_id, c.poll_ts, contract_type, state_key, trade_ref, side, price,
       quantity::DOUBLE AS quantity, exec_value::DOUBLE AS exec_value, fee::DOUBLE AS fee, trade_ts
FROM candidates c
LEFT JOIN last_logged USING (account_id, state_key)
WHERE record IS NULL
   OR trade_ref IS DISTINCT FROM record.trade_ref OR side IS DISTINCT FROM record.side
   OR quantity IS DISTINCT FROM record.quantity OR exec_value IS DISTINCT FROM record.exec_value
   OR fee IS DISTINCT FROM record.fee OR trade_ts IS DISTINCT FROM record.trade_ts
   OR (price IS NULL) != (record.price IS NULL) OR abs(price - record.price) > 1e-8
