SELECT contract_type, account_id, fill_id, order_id, instrument, coin, lower(side) AS side, price::DOUBLE AS price,
       quantity::DOUBLE AS quantity, dollar_value::DOUBLE AS dollar_value, dollar_fee::DOUBLE AS dollar_fee,
       liquidation, fill_ts, @utc(fill_ts)::DATE AS fill_date
FROM executions
