SELECT coin, timezone('UTC', time_bucket(INTERVAL 15 MINUTE, @utc(fill_ts)) - to_minutes(back)) AS window_start,
       count(*) AS executions, sum(if(is_buy, dollar_value, 0))::DOUBLE AS buy_usd,
       sum(if(is_buy, 0, dollar_value))::DOUBLE AS sell_usd, count(*) FILTER (liquidation) AS liquidations
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM executions)
WHERE epoch_us(landed_ts) - epoch_us(fill_ts) <= 3600000000
GROUP BY ALL
