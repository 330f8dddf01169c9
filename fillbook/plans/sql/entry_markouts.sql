SELECT contract_type, account_id, fill_id, horizon_minutes, instrument, own::DOUBLE AS price,
       later::DOUBLE AS later_price, if(is_buy, later - own, own - later)::DOUBLE / own::DOUBLE AS move
FROM (SELECT e.contract_type, e.account_id, e.fill_id, horizon_minutes, e.instrument, e.is_buy, e.price AS own,
             arg_max(l.price, l.turn) AS later
      FROM (SELECT *, unnest([5, 60, 1440]) AS horizon_minutes FROM executions WHERE opening) e
      LEFT JOIN executions l
          ON l.contract_type = e.contract_type AND l.instrument = e.instrument AND l.fill_ts > e.fill_ts
         AND epoch_us(l.fill_ts) <= epoch_us(e.fill_ts) + horizon_minutes::BIGINT * 60000000
      GROUP BY ALL)
