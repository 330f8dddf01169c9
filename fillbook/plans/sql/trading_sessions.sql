SELECT account_id, session_no, min(fill_ts) AS start_ts, max(fill_ts) AS end_ts, count(*) AS executions,
       count(DISTINCT (contract_type, instrument)) AS instruments, sum(dollar_value)::DOUBLE AS volume_usd
FROM (SELECT *, 1 + count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY account_id ORDER BY turn) AS session_no
      FROM (SELECT *, epoch_us(fill_ts) - lag(epoch_us(fill_ts)) OVER (PARTITION BY account_id ORDER BY turn) AS pause
            FROM executions))
GROUP BY ALL
