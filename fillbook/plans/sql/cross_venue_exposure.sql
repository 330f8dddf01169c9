WITH nets AS (
    SELECT account_id, coin, contract_type, instrument, sum(signed_quantity) AS net,
           sum(if(contract_type = 'inverse', signed_quantity, signed_quantity * last_price)) AS usd
    FROM (SELECT *, arg_max(price, turn) OVER (PARTITION BY contract_type, instrument) AS last_price FROM executions)
    GROUP BY ALL
), coins AS (
    SELECT account_id, coin, sum(if(contract_type = 'inverse', usd, 0)) AS inverse,
           sum(if(contract_type = 'usdt_perp', usd, 0)) AS linear, sum(if(contract_type = 'spot', usd, 0)) AS spot
    FROM nets
    GROUP BY ALL
    HAVING bool_or(net != 0)
)
SELECT account_id, coin, inverse::DOUBLE AS inverse_usd, linear::DOUBLE AS linear_usd, spot::DOUBLE AS spot_usd,
       (inverse + linear + spot)::DOUBLE AS net_usd, (abs(inverse) + abs(linear) + abs(spot))::DOUBLE AS gross_usd,
       least(inverse, linear, spot) < 0 AND greatest(inverse, linear, spot) > 0 AS hedged
FROM coins
