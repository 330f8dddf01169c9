-- Listed derivative fills under the venue's names, with the fields that were sent but do not read.
SELECT response_id, pos, account_id, poll_ts, page, fill_id, order_id, instrument AS symbol, cross_seq, side, exec_type,
       price::DOUBLE AS exec_price, quantity::DOUBLE AS exec_qty, exec_value::DOUBLE AS exec_value,
       fee::DOUBLE AS exec_fee, closed_size::DOUBLE AS closed_size, fill_ts AS exec_ts,
       @utc(fill_ts)::DATE AS exec_date_utc, strftime(@utc(fill_ts), '%H:%M:%S') AS exec_time_utc,
       list_sort([
           field FOR field IN [
               if(price IS NULL, 'exec_price', NULL), if(quantity IS NULL, 'exec_qty', NULL),
               if(exec_value IS NULL, 'exec_value', NULL), if(fee IS NULL, 'exec_fee', NULL),
               if(closed_size IS NULL, 'closed_size', NULL),
               if(fill_ts IS NULL, if(contract_type = 'inverse', 'exec_time', 'trade_time'), NULL)]
           IF (record ->> field) IS NOT NULL]) AS unparsed,
       contract_type, record
FROM listed_fills
