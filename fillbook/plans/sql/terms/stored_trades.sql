-- All inverse trades, opening linear fills and spot buy orders of the history.
SELECT * REPLACE (quantity::DOUBLE AS quantity, exec_value::DOUBLE AS exec_value, fee::DOUBLE AS fee,
                  closed_size::DOUBLE AS closed_size)
FROM rolled_up
WHERE poll_ts IS NULL AND (contract_type != 'spot' OR opening)
