SELECT account_id, state_key, poll_ts, trade_ref, side, price,
       quantity::DOUBLE AS quantity, exec_value::DOUBLE AS exec_value, fee::DOUBLE AS fee, trade_ts,
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER key THEN 'replaced' ELSE 'inserted' END AS action
FROM (SELECT account_id, state_key, poll_ts, record.*, true AS stored FROM last_logged
      UNION ALL BY NAME
      SELECT *, false AS stored FROM candidates)
WINDOW key AS (PARTITION BY account_id, state_key)
QUALIFY row_number() OVER (key ORDER BY poll_ts DESC, stored DESC, contract_type DESC) = 1
