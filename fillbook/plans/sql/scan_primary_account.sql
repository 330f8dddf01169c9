SELECT response_id, account_id, poll_ts, page, elements[1] ->> 'uuid' AS wallet_uuid, len(elements) AS wallets
FROM replies
WHERE feed = 'accounts'
