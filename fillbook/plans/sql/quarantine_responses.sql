SELECT source, response_id, account_id, poll_ts, status,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN feed NOT IN ('positions', 'inverse_fills', 'linear_fills', 'closed_pnl', 'spot_fills', 'accounts')
                THEN 'unknown_feed'
            WHEN feed IN ('positions', 'closed_pnl') AND coalesce(contract_type, '') NOT IN ('inverse', 'usdt_perp')
                THEN 'unknown_contract_type'
       END AS reason,
       fault IS NOT NULL AND reply_id IS NOT NULL AS recovered
FROM attempts
WHERE reason IS NOT NULL
