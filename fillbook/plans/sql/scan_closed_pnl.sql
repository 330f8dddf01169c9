SELECT response_id, pos, account_id, poll_ts, contract_type,
       record ->> 'symbol' AS symbol, record ->> 'order_id' AS order_id, record ->> 'side' AS side,
       @amount(record ->> 'closed_size')::DOUBLE AS closed_size, @amount(record ->> 'pnl')::DOUBLE AS pnl,
       @epoch_time(record ->> 'created_at') AS closed_ts, list_sort(coalesce(json_keys(record), [])) AS field_names
FROM listings
WHERE feed = 'closed_pnl' AND contract_type IN ('inverse', 'usdt_perp')
