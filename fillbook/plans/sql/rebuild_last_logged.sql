WITH journaled AS (
    SELECT *
    FROM rolled_up t
    WHERE poll_ts IS NULL AND opening AND EXISTS (
        SELECT 1 FROM current_pages p
        WHERE p.account_id = t.account_id AND p.asset = t.instrument AND p.side = t.label
          AND starts_with(p.entry_date, @entry_date(t.trade_ts)))
    QUALIFY row_number() OVER (
        PARTITION BY account_id, state_key ORDER BY rank_ts DESC, last_fill_id DESC, contract_type DESC, trade_ref) = 1
)
SELECT account_id, state_key, r.poll_ts, t.trade_ref, t.side, t.price, t.quantity::DOUBLE AS quantity,
       t.exec_value::DOUBLE AS exec_value, t.fee::DOUBLE AS fee, t.trade_ts,
       CASE WHEN t.trade_ts IS NULL THEN 'not_in_journal'
            WHEN s.record IS NULL THEN 'restored'
            WHEN (t.trade_ref, t.side, t.quantity, t.exec_value, t.fee, t.trade_ts) IS NOT DISTINCT FROM
                 (record.trade_ref, record.side, record.quantity, record.exec_value, record.fee, record.trade_ts)
                 AND coalesce(abs(t.price - record.price) <= 1e-8, t.price IS NULL AND record.price IS NULL) THEN 'same'
            ELSE 'differs' END AS status
FROM journaled t
FULL JOIN last_logged s USING (account_id, state_key)
JOIN (SELECT DISTINCT account_id, poll_ts FROM journal_replies WHERE is_current) r USING (account_id)
