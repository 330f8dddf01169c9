SELECT account_id, poll_ts, feed, count(*) AS responses, count(DISTINCT (contract_type, symbol, page)) AS requests,
       count(DISTINCT reply_id) AS replies, coalesce(sum(listed), 0)::BIGINT AS records, complete
FROM attempts
LEFT JOIN (SELECT source, response_id, len(elements) AS listed FROM replies) USING (source, response_id)
WHERE feed IN ('positions', 'inverse_fills', 'linear_fills', 'closed_pnl', 'spot_fills')
GROUP BY ALL
