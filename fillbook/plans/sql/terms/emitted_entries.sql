-- Emissions as journal entries.
SELECT way, account_id, poll_ts, contract_type, 'trade' AS name, instrument AS asset, entry_price,
       @entry_date(trade_ts) AS entry_date, label AS side, 'Cryptocurrency' AS market, exchange, database_id
FROM emissions
LEFT JOIN trader_accounts USING (account_id)
