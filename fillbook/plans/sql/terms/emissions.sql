-- The candidates that are news, in each way of running: by poll time or as landed, with or without stored state.
WITH counted AS (
    SELECT c.*, way, stored.record AS stored,
           struct_pack(trade_ref, side, price, quantity, exec_value, fee, trade_ts) AS offered
    FROM (SELECT *, unnest(['scheduled', 'streamed', 'streamed from nothing']) AS way FROM candidates) c
    LEFT JOIN last_logged stored
        ON stored.account_id = c.account_id AND stored.state_key = c.state_key AND way != 'streamed from nothing'
    WHERE stored.poll_ts IS NULL OR c.poll_ts > stored.poll_ts
    QUALIFY way = 'scheduled'
         OR c.poll_ts = max(c.poll_ts) OVER (PARTITION BY way, c.account_id, c.state_key ORDER BY arrival, c.poll_ts)
), paired AS (
    SELECT *,
           coalesce(lag(offered) OVER (PARTITION BY way, account_id, state_key ORDER BY poll_ts, contract_type), stored)
               AS earlier
    FROM counted
)
SELECT *
FROM paired
WHERE earlier IS NULL
   OR trade_ref IS DISTINCT FROM earlier.trade_ref OR side IS DISTINCT FROM earlier.side
   OR quantity IS DISTINCT FROM earlier.quantity OR exec_value IS DISTINCT FROM earlier.exec_value
   OR fee IS DISTINCT FROM earlier.fee OR trade_ts IS DISTINCT FROM earlier.trade_ts
   OR (price IS NULL) != (earlier.price IS NULL) OR abs(price - earlier.price) > 1e-8
