SELECT account_id, poll_ts, first(wallet_uuid ORDER BY wallets = 0, page, response_id) AS wallet_uuid,
       sum(wallets)::BIGINT AS wallets
FROM scan_primary_account
GROUP BY account_id, poll_ts
QUALIFY poll_ts = max(poll_ts) OVER (PARTITION BY account_id)
