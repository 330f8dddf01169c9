SELECT account_id, contract_type, instrument, trade_ref, side, poll_ts, rank_ts,
       max(rank_ts) OVER (PARTITION BY account_id, contract_type, instrument ORDER BY poll_ts) AS newest_ts,
       (epoch_us(newest_ts) - epoch_us(rank_ts)) / 1e6 AS behind_seconds
FROM candidates
QUALIFY rank_ts < newest_ts
