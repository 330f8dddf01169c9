SELECT account_id, times.poll_ts, contract_type, symbol,
       CASE WHEN was.pos IS NULL THEN 'entered' WHEN held.pos IS NULL THEN 'exited'
            WHEN held.side IS DISTINCT FROM was.side THEN 'reversed'
            WHEN held.size IS DISTINCT FROM was.size THEN 'resized' END AS change,
       held.side, held.size::DOUBLE AS size, was.side AS previous_side, was.size::DOUBLE AS previous_size
FROM open_rows held
FULL JOIN (SELECT * REPLACE (snapshot_no + 1 AS snapshot_no) FROM open_rows) was
    USING (account_id, snapshot_no, contract_type, symbol)
JOIN (SELECT DISTINCT account_id, snapshot_no, poll_ts FROM snapshot_rows) times USING (account_id, snapshot_no)
WHERE change IS NOT NULL
