SELECT account_id, contract_type, symbol, order_id, coalesce(r.n, 0) AS records, coalesce(f.n, 0) AS fills,
       r.size::DOUBLE AS recorded_size, f.size::DOUBLE AS filled_size,
       CASE WHEN r.n IS NULL THEN 'no_record' WHEN f.n IS NULL THEN 'no_fills'
            WHEN r.size = f.size THEN 'matched' ELSE 'size_differs' END AS status
FROM (SELECT account_id, contract_type, symbol, order_id, count(*) AS n, sum(closed_size) AS size
      FROM (SELECT DISTINCT * FROM closed_pnl)
      GROUP BY ALL) r
FULL JOIN (SELECT account_id, contract_type, instrument AS symbol, order_id, count(*) AS n, sum(closed_size) AS size
           FROM executions
           WHERE closed_size > 0
           GROUP BY ALL) f USING (account_id, contract_type, symbol, order_id)
WHERE order_id IS NOT NULL
