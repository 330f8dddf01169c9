WITH forced AS (
    SELECT account_id, contract_type, instrument, cross_seq AS trade_ref, side, min(fill_ts) AS trade_ts,
           sum(@units(price) * @units(exec_value)) AS weighted,
           nullif(sum(@units(exec_value)) FILTER (price IS NOT NULL), 0) AS weight
    FROM stored_fills
    WHERE contract_type = 'inverse' AND exec_type = 'Liquidation'
      AND fill_ts IS NOT NULL AND cross_seq IS NOT NULL AND side IS NOT NULL
    GROUP BY ALL
), chosen AS (
    SELECT 1 AS selection, *, 'Forced' AS market, 'Bybit' AS venue, if(side = 'Buy', 'Long', 'Short') AS label,
           (2 * abs(weighted) + abs(weight)) // (2 * abs(weight)) AS eighths,
           sign(weighted) * sign(weight) * @shown_price(eighths) AS entry_price
    FROM forced
    UNION ALL BY NAME
    SELECT 2 AS selection, *, 'Perpetuals' AS market, 'Desk A' AS venue
    FROM rolled_up
    WHERE poll_ts IS NULL AND contract_type = 'usdt_perp' AND instrument IN ('ZORVUSDT', 'QUAMUSDT')
    UNION ALL BY NAME
    SELECT 3 AS selection, *, 'Cryptocurrency' AS market, 'Desk B' AS venue
    FROM rolled_up
    WHERE poll_ts IS NULL AND contract_type = 'spot' AND side = 'SELL'
    UNION ALL BY NAME
    SELECT 4 AS selection, *, 'Cryptocurrency' AS market, exchange AS venue
    FROM rolled_up
    WHERE poll_ts IS NULL AND contract_type = 'inverse' AND instrument = 'ZORVUSD'
)
SELECT selection, account_id, contract_type, instrument AS asset, trade_ref, coalesce(side, '') AS trade_side, trade_ts,
       entry_price, @entry_date(trade_ts) AS entry_date, label AS side, market, venue AS exchange
FROM chosen
