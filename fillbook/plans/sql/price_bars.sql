SELECT *, lag(close_price) OVER (PARTITION BY contract_type, instrument ORDER BY bar_ts) AS previous_close
FROM (SELECT contract_type, instrument, timezone('UTC', date_trunc('hour', @utc(fill_ts))) AS bar_ts,
             arg_min(price, turn)::DOUBLE AS open_price, max(price)::DOUBLE AS high_price,
             min(price)::DOUBLE AS low_price, arg_max(price, turn)::DOUBLE AS close_price,
             sum(price * quantity)::DOUBLE / sum(quantity)::DOUBLE AS mean_price,
             sum(dollar_value)::DOUBLE AS volume_usd, count(*) AS executions
      FROM executions
      GROUP BY ALL)
