-- The last open row of each symbol in each snapshot.
SELECT *
FROM snapshot_rows
WHERE symbol IS NOT NULL AND position_value > 0
QUALIFY pos = max(pos) OVER (PARTITION BY account_id, poll_ts, contract_type, symbol)
