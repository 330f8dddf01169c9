SELECT account_id, trade_ref AS order_id, instrument AS product_id, side, @utc(trade_ts)::DATE AS order_date, price,
       quantity::DOUBLE AS size, fee::DOUBLE AS commission, trade_ts AS first_ts,
       strftime(@utc(trade_ts), '%H:%M:%S') AS first_time, fills
FROM rolled_up
WHERE contract_type = 'spot' AND poll_ts IS NULL
