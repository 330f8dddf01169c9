-- Every response with the id of its request's reply, and whether its poll or read is complete.
SELECT *,
       bool_and(reply_id IS NOT NULL) OVER poll AS complete,
       max(landed_ts) OVER poll AS arrival
FROM (SELECT *, max(response_id) FILTER (fault IS NULL) OVER request AS reply_id
      FROM responses
      WINDOW request AS (PARTITION BY source, account_id, poll_ts, feed, contract_type, symbol, page))
WINDOW poll AS (PARTITION BY source, account_id, poll_ts)
