SELECT response_id, pos, account_id, poll_ts, page, fill_id, order_id, instrument AS product_id, side,
       price::DOUBLE AS price, quantity::DOUBLE AS size, fee::DOUBLE AS commission, fill_ts,
       @utc(fill_ts)::DATE AS fill_date, strftime(@utc(fill_ts), '%H:%M:%S') AS fill_time
FROM listed_fills
WHERE contract_type = 'spot' AND order_id IS NOT NULL AND instrument IS NOT NULL AND side IS NOT NULL
  AND price IS NOT NULL AND quantity IS NOT NULL AND fee IS NOT NULL AND fill_ts IS NOT NULL
