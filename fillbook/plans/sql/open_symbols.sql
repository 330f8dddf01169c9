SELECT *, len(inverse_symbols) + len(linear_symbols) > 0 AS in_position
FROM (SELECT account_id, poll_ts,
             list_sort(list_distinct(list(if(position_value > 0 AND contract_type = 'inverse', symbol, NULL))))
                 AS inverse_symbols,
             list_sort(list_distinct(list(if(position_value > 0 AND contract_type = 'usdt_perp', symbol, NULL))))
                 AS linear_symbols
      FROM snapshot_rows
      WHERE newest
      GROUP BY ALL)
