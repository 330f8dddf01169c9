SELECT * EXCLUDE (contract_type, record, cross_seq, exec_date_utc, exec_time_utc),
       list_sort([field FOR field IN coalesce(json_keys(record), []) IF field NOT IN (
           'fill_id', 'order_id', 'symbol', 'side', 'exec_type', 'exec_price', 'exec_qty', 'exec_value', 'exec_fee',
           'closed_size', 'trade_time')]) AS extra_fields
FROM listed_derivative_fills
WHERE contract_type = 'usdt_perp'
