SELECT account_id, poll_ts, instrument AS product_id, trade_ref, price,
       quantity::DOUBLE AS quantity, fee::DOUBLE AS fee, trade_ts
FROM candidates
WHERE contract_type = 'spot'
