-- The fills that replies list, under one set of names, typed.
SELECT * EXCLUDE (sent_time) REPLACE (
           @amount(price) AS price, @amount(quantity) AS quantity, @amount(fee) AS fee,
           @amount(exec_value) AS exec_value, @amount(closed_size) AS closed_size),
       if(contract_type = 'spot', @iso_time(sent_time), @epoch_time(sent_time)) AS fill_ts
FROM (SELECT response_id, pos, account_id, poll_ts, page, complete, arrival, record,
             CASE feed WHEN 'inverse_fills' THEN 'inverse' WHEN 'linear_fills' THEN 'usdt_perp' ELSE 'spot' END
                 AS contract_type,
             record ->> 'fill_id' AS fill_id, record ->> 'order_id' AS order_id, record ->> 'side' AS side,
             record ->> 'exec_type' AS exec_type, record ->> 'cross_seq' AS cross_seq,
             record ->> 'exec_value' AS exec_value, record ->> 'closed_size' AS closed_size,
             record ->> if(feed = 'spot_fills', 'product_id', 'symbol') AS instrument,
             record ->> if(feed = 'spot_fills', 'price', 'exec_price') AS price,
             record ->> if(feed = 'spot_fills', 'size', 'exec_qty') AS quantity,
             record ->> if(feed = 'spot_fills', 'commission', 'exec_fee') AS fee,
             record ->> CASE feed WHEN 'inverse_fills' THEN 'exec_time' WHEN 'linear_fills' THEN 'trade_time'
                                  ELSE 'sequence_timestamp' END AS sent_time
      FROM listings
      WHERE feed IN ('inverse_fills', 'linear_fills', 'spot_fills'))
