-- What each complete poll offers for the journal, with the time at which the poll had landed.
SELECT t.*, polls.arrival
FROM rolled_up t
JOIN (SELECT DISTINCT account_id, poll_ts, arrival FROM attempts WHERE source = 'poll_responses') polls
    USING (account_id, poll_ts)
WHERE opening AND (contract_type = 'spot' OR EXISTS (
    SELECT 1 FROM scan_positions p
    WHERE p.account_id = t.account_id AND p.poll_ts = t.poll_ts AND p.contract_type = t.contract_type
      AND p.symbol = t.instrument AND p.position_value > 0))
QUALIFY row_number() OVER (
    PARTITION BY account_id, poll_ts, contract_type, instrument
    ORDER BY rank_ts DESC, if(contract_type = 'spot', NULL, first_listed), trade_ref) = 1
