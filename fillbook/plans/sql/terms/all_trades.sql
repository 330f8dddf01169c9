-- Trades of the stored history (poll_ts is null) and of each complete poll, with the price a journal shows.
WITH fills AS (
    SELECT * FROM stored_fills UNION ALL BY NAME SELECT * FROM listed_fills WHERE complete
), sums AS (
    SELECT account_id, poll_ts, contract_type, instrument, cross_seq AS trade_ref, side,
           sum(@units(price) * @units(exec_value)) AS weighted,
           nullif(sum(@units(exec_value)) FILTER (price IS NOT NULL), 0) AS weight,
           sum(coalesce(quantity, 0)) AS quantity, sum(coalesce(exec_value, 0)) AS exec_value,
           sum(coalesce(fee, 0)) AS fee, sum(coalesce(closed_size, 0)) AS closed_size,
           min(fill_ts) AS trade_ts, max(fill_ts) AS rank_ts, count(*) AS fills, max(fill_id) AS last_fill_id,
           min([page, response_id, pos]) AS first_listed, max(landed_ts) AS updated_ts
    FROM fills
    WHERE contract_type = 'inverse' AND exec_type = 'Trade' AND fill_ts IS NOT NULL
      AND instrument IS NOT NULL AND cross_seq IS NOT NULL AND side IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT account_id, poll_ts, contract_type, instrument, fill_id, side, @units(price), 1, quantity, exec_value,
           fee, closed_size, fill_ts, fill_ts, 1, fill_id, [page, response_id, pos], landed_ts
    FROM fills
    WHERE contract_type = 'usdt_perp' AND exec_type = 'Trade' AND fill_ts IS NOT NULL
    UNION ALL
    SELECT account_id, poll_ts, contract_type, instrument, order_id, side, sum(@units(price)), count(*),
           sum(quantity), NULL, sum(fee), NULL, min(fill_ts), min(fill_ts), count(*), NULL,
           min([page, response_id, pos]), NULL
    FROM fills
    WHERE contract_type = 'spot' AND order_id IS NOT NULL AND instrument IS NOT NULL AND side IS NOT NULL
      AND price IS NOT NULL AND quantity IS NOT NULL AND fee IS NOT NULL AND fill_ts IS NOT NULL
    GROUP BY account_id, poll_ts, contract_type, instrument, order_id, side, @utc(fill_ts)::DATE
)
SELECT *,
       weighted::DOUBLE / weight::DOUBLE / 1e8 AS price,
       (2 * abs(weighted) + abs(weight)) // (2 * abs(weight)) AS eighths,
       eighths // 1000 + (eighths % 1000 + eighths // 1000 % 2 > 500)::INT AS fifths,
       (sign(weighted) * sign(weight) * fifths)::DOUBLE / 1e5 AS entry_price,
       if(contract_type = 'spot', side = 'BUY', closed_size = 0) AS opening,
       if(side = if(contract_type = 'spot', 'BUY', 'Buy'), 'Long', 'Short') AS label,
       if(contract_type = 'spot', @utc(trade_ts)::DATE, NULL) AS spot_date,
       if(contract_type = 'spot', 'Coinbase', 'Bybit') AS exchange,
       if(contract_type = 'spot', 'CB_', 'BYBIT_') || instrument AS state_key
FROM sums
