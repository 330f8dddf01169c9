WITH trades AS (
    SELECT account_id, contract_type, min(trade_ts) AS trade_ts,
           (epoch_us(min(arrival)) - epoch_us(min(trade_ts))) / 1e6 AS delay
    FROM candidates
    GROUP BY account_id, contract_type, instrument, trade_ref, side, spot_date
)
SELECT contract_type, @utc(trade_ts)::DATE AS trade_date, count(*) AS trades,
       count(*) FILTER (delay > 600) AS late_trades, avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM trades
JOIN polling_starts USING (account_id)
WHERE trade_ts > polled_since
GROUP BY ALL
