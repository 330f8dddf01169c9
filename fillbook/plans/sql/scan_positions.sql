SELECT response_id, pos, account_id, poll_ts, page, contract_type,
       record ->> 'symbol' AS symbol, record ->> 'side' AS side, @amount(record ->> 'size')::DOUBLE AS size,
       @amount(record ->> 'position_value')::DOUBLE AS position_value,
       @amount(record ->> 'entry_price')::DOUBLE AS entry_price
FROM listings
WHERE feed = 'positions' AND contract_type IN ('inverse', 'usdt_perp')
