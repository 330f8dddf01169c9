SELECT e.contract_type, e.account_id, e.fill_id, e.instrument, e.price::DOUBLE AS price, count(p.fill_id) AS peers,
       sum(p.price * p.quantity)::DOUBLE / sum(p.quantity)::DOUBLE AS peer_price,
       if(e.is_buy, e.price / peer_price, peer_price / e.price) AS cost_ratio
FROM executions e
LEFT JOIN executions p
    ON p.contract_type = e.contract_type AND p.instrument = e.instrument AND p.account_id != e.account_id
   AND epoch_us(p.fill_ts) BETWEEN epoch_us(e.fill_ts) - 3600000000 AND epoch_us(e.fill_ts)
WHERE e.opening
GROUP BY e.contract_type, e.account_id, e.fill_id, e.instrument, e.price, e.is_buy
