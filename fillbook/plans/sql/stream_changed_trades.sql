SELECT account_id, state_key, row_number() OVER key AS version, poll_ts,
       CASE WHEN version = 1 THEN 'first'
            WHEN trade_ref IS NOT DISTINCT FROM lag(trade_ref) OVER key
             AND side IS NOT DISTINCT FROM lag(side) OVER key THEN 'amended'
            ELSE 'new_trade' END AS change,
       trade_ref, side, price, quantity::DOUBLE AS quantity, exec_value::DOUBLE AS exec_value, fee::DOUBLE AS fee,
       trade_ts
FROM emissions
WHERE way = 'streamed from nothing'
WINDOW key AS (PARTITION BY account_id, state_key ORDER BY poll_ts, contract_type)
