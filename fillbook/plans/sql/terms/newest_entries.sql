-- Those trades as journal entries.
SELECT account_id, contract_type, 'trade' AS name, instrument AS asset, entry_price,
       @entry_date(trade_ts) AS entry_date, label AS side, 'Cryptocurrency' AS market, exchange
FROM newest_trades
