SELECT e.contract_type, e.account_id, fill_id, instrument AS symbol, e.order_id, fill_ts, pnl_id, closed_ts,
       pnl::DOUBLE AS pnl
FROM executions e
LEFT JOIN closed_pnl r
    ON r.account_id = e.account_id AND r.contract_type = e.contract_type AND r.symbol = e.instrument
   AND r.order_id = e.order_id AND epoch_us(closed_ts) - epoch_us(fill_ts) BETWEEN 0 AND 1800000000
WHERE e.closed_size > 0
QUALIFY row_number() OVER (PARTITION BY e.contract_type, e.account_id, fill_id ORDER BY closed_ts, pnl_id) = 1
