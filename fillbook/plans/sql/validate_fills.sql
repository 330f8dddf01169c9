WITH fields AS (
    SELECT *
    FROM (SELECT *, exec_type AS sent_type FROM sent_fills)
    UNPIVOT INCLUDE NULLS (raw_text FOR field IN (
        order_id, side, exec_type, cross_seq, exec_price, exec_qty, exec_value, exec_fee, closed_size, exec_time,
        trade_time, price, size, commission, sequence_timestamp))
    WHERE CASE WHEN field = 'side' THEN true
               WHEN field = 'order_id' THEN sent_type IS DISTINCT FROM 'Funding'
               WHEN field IN ('cross_seq', 'exec_time') THEN contract_type = 'inverse'
               WHEN field = 'trade_time' THEN contract_type = 'usdt_perp'
               ELSE (field IN ('price', 'size', 'commission', 'sequence_timestamp')) = (contract_type = 'spot') END
)
SELECT contract_type, account_id, fill_id, field,
       CASE WHEN raw_text IS NULL THEN 'missing'
            WHEN field IN ('order_id', 'exec_type', 'cross_seq') THEN NULL
            WHEN field = 'side' AND contract_type = 'spot' THEN if(raw_text IN ('BUY', 'SELL'), NULL, 'unknown_side')
            WHEN field = 'side' THEN if(raw_text IN ('Buy', 'Sell'), NULL, 'unknown_side')
            WHEN field = 'sequence_timestamp' THEN if(@iso_time(raw_text) IS NULL, 'unreadable', NULL)
            WHEN field IN ('exec_time', 'trade_time') THEN if(@epoch_time(raw_text) IS NULL, 'unreadable', NULL)
            WHEN @amount(raw_text) IS NULL THEN 'unreadable'
            WHEN field IN ('exec_price', 'exec_qty', 'price', 'size') AND @amount(raw_text) <= 0 THEN 'not_positive'
       END AS problem,
       raw_text
FROM fields
WHERE problem IS NOT NULL
