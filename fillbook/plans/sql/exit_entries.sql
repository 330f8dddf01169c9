WITH closings AS (
    SELECT account_id, contract_type, instrument, order_id, is_buy, sum(closed_size)::DOUBLE AS closed,
           sum(price * closed_size)::DOUBLE AS worth, max(fill_ts) AS exit_ts, bool_or(liquidation) AS liquidated,
           min(turn) AS turn
    FROM executions
    WHERE closed_size > 0 AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT c.account_id, c.contract_type, c.instrument AS symbol, c.order_id, if(c.is_buy, 'Short', 'Long') AS side,
       closed AS closed_size, worth / closed AS exit_price, exit_ts, liquidated,
       e.fill_id AS entry_fill_id, e.fill_ts AS entry_ts, e.price::DOUBLE AS entry_price
FROM closings c
ASOF LEFT JOIN (SELECT * FROM executions WHERE closed_size = 0) e
    ON e.account_id = c.account_id AND e.contract_type = c.contract_type AND e.instrument = c.instrument
   AND e.is_buy = (NOT c.is_buy) AND e.turn < c.turn
