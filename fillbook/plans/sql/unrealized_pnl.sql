SELECT s.account_id, poll_ts, s.contract_type, pos, symbol, price::DOUBLE AS mark_price, fill_ts AS mark_ts,
       CASE side WHEN 'Buy' THEN 1 WHEN 'Sell' THEN -1 END * size::DOUBLE * (price - entry_price)::DOUBLE
           / if(entry_price > 0, if(s.contract_type = 'inverse', entry_price, 1), NULL) AS unrealized_usd
FROM snapshot_rows s
ASOF LEFT JOIN (SELECT contract_type, instrument, fill_ts, arg_max(price, turn) AS price
                FROM executions
                WHERE contract_type != 'spot'
                GROUP BY ALL) m
    ON m.contract_type = s.contract_type AND m.instrument = s.symbol AND m.fill_ts <= s.poll_ts
WHERE symbol IS NOT NULL AND position_value > 0
