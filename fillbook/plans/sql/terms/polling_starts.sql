-- Each account's first complete poll.
SELECT account_id, min(poll_ts) AS polled_since
FROM attempts
WHERE source = 'poll_responses' AND complete
GROUP BY account_id
