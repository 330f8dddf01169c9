SELECT account_id, page, poll_ts, response_id, len(elements) AS listed, strlen(body) AS body_bytes,
       sha256(body) AS body_sha256
FROM journal_replies
WHERE is_current
