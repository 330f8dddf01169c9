-- Each spot holding played forward one execution at a time.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER holding AS step, sum(if(is_buy, quantity, 0)) OVER holding AS bought
    FROM executions
    WHERE contract_type = 'spot'
    WINDOW holding AS (PARTITION BY account_id, instrument ORDER BY turn)
), played AS (
    SELECT DISTINCT account_id, instrument, 0 AS step, 0::DECIMAL(28, 8) AS held, 0::DECIMAL(28, 8) AS taken,
           0::DOUBLE AS average
    FROM steps
    UNION ALL
    SELECT s.account_id, s.instrument, s.step, greatest(held + signed_quantity, 0),
           if(is_buy, NULL, least(held, quantity)),
           if(is_buy, (held * average + quantity * price + coalesce(fee, 0)) / (held + quantity), average)
    FROM played p
    JOIN steps s ON s.account_id = p.account_id AND s.instrument = p.instrument AND s.step = p.step + 1
)
SELECT * FROM steps JOIN played USING (account_id, instrument, step)
