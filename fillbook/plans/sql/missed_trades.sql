WITH first_seen AS (
    SELECT *
    FROM rolled_up
    WHERE poll_ts IS NOT NULL AND opening AND instrument IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, contract_type, instrument, trade_ref, side, spot_date
        ORDER BY poll_ts, first_listed) = 1
)
SELECT account_id, contract_type, instrument, trade_ref, side, price, quantity::DOUBLE AS quantity, trade_ts, poll_ts,
       if(EXISTS (SELECT 1 FROM candidates c
                  WHERE c.account_id = t.account_id AND c.poll_ts = t.poll_ts
                    AND c.contract_type = t.contract_type AND c.instrument = t.instrument),
          'superseded', 'position_closed') AS reason
FROM first_seen t
JOIN polling_starts USING (account_id)
WHERE trade_ts > polled_since
  AND NOT EXISTS (
      SELECT 1 FROM candidates c
      WHERE c.account_id = t.account_id AND c.contract_type = t.contract_type AND c.instrument = t.instrument
        AND c.trade_ref IS NOT DISTINCT FROM t.trade_ref AND c.side IS NOT DISTINCT FROM t.side
        AND c.spot_date IS NOT DISTINCT FROM t.spot_date)
