-- The stored fills that move a position. turn is their place in fill order.
SELECT *,
       side IN ('Buy', 'BUY') AS is_buy,
       if(is_buy, quantity, -quantity) AS signed_quantity,
       if(contract_type = 'inverse', quantity, price * quantity) AS dollar_value,
       if(contract_type = 'inverse', fee * price, fee) AS dollar_fee,
       exec_type IS NOT DISTINCT FROM 'Liquidation' AS liquidation,
       if(contract_type = 'spot', is_buy, closed_size = 0) AS opening,
       regexp_replace(
           instrument, CASE contract_type WHEN 'inverse' THEN 'USD$' WHEN 'spot' THEN '-USD$' ELSE 'USDT$' END, ''
       ) AS coin,
       row_number() OVER (ORDER BY fill_ts, fill_id, account_id, contract_type) AS turn
FROM stored_fills
WHERE fill_ts IS NOT NULL AND price > 0 AND quantity > 0
  AND if(contract_type = 'spot', side IN ('BUY', 'SELL'),
         side IN ('Buy', 'Sell') AND exec_type IN ('Trade', 'Liquidation'))
