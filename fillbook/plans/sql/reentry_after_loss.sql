SELECT pnl_id, r.account_id, closed_ts, usd::DOUBLE AS loss_usd, count(fill_id) AS reentries,
       count(*) FILTER (e.contract_type = r.contract_type AND instrument = symbol) AS same_symbol,
       coalesce(sum(dollar_value), 0)::DOUBLE AS reentry_usd, min(fill_ts) AS first_reentry_ts
FROM dollar_results r
LEFT JOIN executions e
    ON e.account_id = r.account_id AND e.closed_size = 0
   AND epoch_us(fill_ts) - epoch_us(closed_ts) BETWEEN 1 AND 3600e6
WHERE usd < 0
GROUP BY ALL
