WITH swaps AS (
    SELECT *, @utc(fill_ts)::DATE AS fill_date, if(is_buy, 1, -1) AS direction,
           if(contract_type = 'inverse', (2 * @units(quantity) * 100000000 + @units(price)) // (2 * @units(price)),
              @units(quantity)) AS coins,
           @units(quantity) * if(contract_type = 'inverse', 100000000, @units(price)) AS dollars
    FROM executions
), days AS (
    SELECT DISTINCT fill_date AS value_date FROM swaps
), closes AS (
    SELECT contract_type, instrument, value_date, arg_max(@units(price), turn) AS close
    FROM swaps JOIN days ON fill_date <= value_date
    GROUP BY ALL
), held AS (
    SELECT account_id, contract_type, instrument, value_date, sum(direction * coins) AS coins,
           -sum(direction * dollars) AS cash
    FROM swaps JOIN days ON fill_date <= value_date
    GROUP BY ALL
), paid AS (
    SELECT account_id, value_date, sum(@units(fee) * if(contract_type = 'inverse', @units(price), 100000000)) AS costs
    FROM (SELECT account_id, contract_type, fill_ts, fee, price FROM executions
          UNION ALL
          SELECT account_id, contract_type, fill_ts, fee, price FROM stored_fills WHERE exec_type = 'Funding')
    JOIN days ON @utc(fill_ts)::DATE <= value_date
    GROUP BY ALL
), valued AS (
    SELECT account_id, value_date, sum(cash) AS cash, sum(coins * close) AS holdings, coalesce(max(costs), 0) AS costs
    FROM held JOIN closes USING (contract_type, instrument, value_date) LEFT JOIN paid USING (account_id, value_date)
    GROUP BY ALL
)
SELECT account_id, value_date, cash / 1e16 AS cash_usd, holdings / 1e16 AS holdings_usd, costs / 1e16 AS costs_usd,
       total / 1e16 AS total_usd,
       (total - lag(total, 1, 0) OVER (PARTITION BY account_id ORDER BY value_date)) / 1e16 AS day_usd
FROM (SELECT *, cash + holdings - costs AS total FROM valued)
