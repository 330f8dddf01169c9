WITH compared AS (
    SELECT *,
           (SELECT coalesce(sum(signed_quantity), 0) FROM executions e
            WHERE e.account_id = s.account_id AND e.contract_type = s.contract_type AND e.contract_type != 'spot'
              AND e.instrument = s.symbol AND e.fill_ts <= s.poll_ts) AS filled
    FROM (SELECT account_id, poll_ts, contract_type, symbol,
                 coalesce(sum(CASE side WHEN 'Buy' THEN size WHEN 'Sell' THEN -size END), 0) AS listed
          FROM snapshot_rows
          WHERE symbol IS NOT NULL
          GROUP BY ALL) s
)
SELECT account_id, poll_ts, contract_type, symbol, listed::DOUBLE AS reported, filled::DOUBLE AS computed,
       (listed - filled)::DOUBLE AS difference, listed = filled AS agrees
FROM compared
