-- The reply of each request, with the elements that it lists.
SELECT * EXCLUDE (symbol),
       CASE coalesce(feed, 'journal')
           WHEN 'positions' THEN body -> '$.result[*]'
           WHEN 'inverse_fills' THEN body -> '$.result.trade_list[*]'
           WHEN 'linear_fills' THEN body -> '$.result.data[*]'
           WHEN 'closed_pnl' THEN body -> '$.result.data[*]'
           WHEN 'spot_fills' THEN body -> '$.fills[*]'
           WHEN 'accounts' THEN body -> '$.accounts[*]'
           WHEN 'journal' THEN body -> '$.results[*]'
       END AS elements
FROM attempts
WHERE response_id = reply_id
