WITH charges AS (
    SELECT account_id, contract_type, fill_ts, dollar_value, dollar_fee, NULL AS funding FROM executions
    UNION ALL
    SELECT account_id, contract_type, fill_ts, NULL, NULL, if(contract_type = 'inverse', fee * price, fee)
    FROM stored_fills
    WHERE exec_type = 'Funding' AND fill_ts IS NOT NULL
)
SELECT account_id, coalesce(month, 'all') AS period, coalesce(kind, 'all') AS contract_type,
       count(dollar_value) AS executions, coalesce(sum(dollar_value), 0)::DOUBLE AS volume_usd,
       sum(greatest(dollar_fee, 0))::DOUBLE AS fees_usd, sum(least(dollar_fee, 0))::DOUBLE AS rebates_usd,
       coalesce(sum(funding), 0)::DOUBLE AS funding_usd
FROM (SELECT * RENAME (contract_type AS kind), strftime(@utc(fill_ts), '%Y-%m') AS month FROM charges)
GROUP BY account_id, CUBE (month, kind)
