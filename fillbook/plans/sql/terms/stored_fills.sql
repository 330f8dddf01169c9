-- The distinct stored fills under one set of names, typed.
SELECT contract_type, account_id, fill_id, order_id, side, exec_type, cross_seq, landed_ts,
       coalesce(symbol, product_id) AS instrument,
       coalesce(@amount(exec_price), @amount(price)) AS price,
       coalesce(@amount(exec_qty), @amount(size)) AS quantity,
       coalesce(@amount(exec_fee), @amount(commission)) AS fee,
       @amount(exec_value) AS exec_value,
       @amount(closed_size) AS closed_size,
       coalesce(@epoch_time(exec_time), @epoch_time(trade_time), @iso_time(sequence_timestamp)) AS fill_ts
FROM sent_fills
