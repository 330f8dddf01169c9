SELECT DISTINCT account_id, contract_type, instrument, state_key
FROM all_trades
WHERE poll_ts IS NULL
