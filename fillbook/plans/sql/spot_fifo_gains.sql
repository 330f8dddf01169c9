WITH matches AS (
    SELECT s.account_id, s.fill_id, s.instrument, s.fill_ts, s.price, b.fill_id AS buy_fill_id, b.fill_ts AS buy_ts,
           b.price AS buy_price, b.step,
           least(b.bought, s.bought - s.held) - greatest(b.bought - b.quantity, s.bought - s.held - s.taken) AS matched
    FROM spot_holdings s
    JOIN spot_holdings b ON b.account_id = s.account_id AND b.instrument = s.instrument AND b.is_buy AND NOT s.is_buy
    UNION ALL
    SELECT account_id, fill_id, instrument, fill_ts, price, NULL, NULL, NULL, step, quantity - taken FROM spot_holdings
)
SELECT account_id, fill_id AS sell_fill_id,
       row_number() OVER (PARTITION BY account_id, fill_id ORDER BY step) AS match_no,
       instrument AS product_id, buy_fill_id, fill_ts AS sell_ts, buy_ts, matched::DOUBLE AS quantity,
       quantity * price AS proceeds, quantity * buy_price AS cost, quantity * (price - buy_price) AS gain
FROM matches
WHERE matched > 0
