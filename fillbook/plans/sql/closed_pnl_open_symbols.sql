SELECT *
FROM scan_closed_pnl
SEMI JOIN position_per_symbol USING (account_id, poll_ts, contract_type, symbol)
WHERE response_id IN (SELECT response_id FROM replies WHERE source = 'poll_responses' AND complete)
