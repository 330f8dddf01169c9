SELECT account_id, fill_id, order_id, instrument AS symbol, side, price::DOUBLE AS exec_price,
       quantity::DOUBLE AS exec_qty, exec_value::DOUBLE AS exec_value, fee::DOUBLE AS exec_fee, fill_ts AS exec_ts,
       @utc(fill_ts)::DATE AS exec_date_utc, strftime(@utc(fill_ts), '%H:%M:%S') AS exec_time_utc
FROM stored_fills
WHERE contract_type = 'usdt_perp' AND exec_type = 'Trade' AND fill_ts IS NOT NULL AND closed_size = 0
