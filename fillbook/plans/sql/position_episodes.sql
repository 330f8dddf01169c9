WITH marked AS (
    SELECT *, lag(snapshot_no) OVER held IS DISTINCT FROM snapshot_no - 1 OR lag(side) OVER held IS DISTINCT FROM side
                  AS starts
    FROM open_rows
    WINDOW held AS (PARTITION BY account_id, contract_type, symbol ORDER BY poll_ts)
), runs AS (
    SELECT account_id, contract_type, symbol, side, run, min(poll_ts) AS first_ts, max(poll_ts) AS last_ts,
           count(*) AS snapshots, max(position_value)::DOUBLE AS peak_value
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY account_id, contract_type, symbol ORDER BY poll_ts) AS run
          FROM marked)
    GROUP BY ALL
)
SELECT account_id, contract_type, symbol, first_ts, side, last_ts,
       (SELECT min(poll_ts) FROM position_snapshots s WHERE s.account_id = r.account_id AND s.poll_ts > r.last_ts)
           AS ended_ts,
       snapshots, peak_value
FROM runs r
