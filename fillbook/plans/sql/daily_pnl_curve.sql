WITH days AS (
    SELECT account_id, pnl_date, count(usd) AS records, coalesce(sum(usd), 0) AS gained
    FROM (SELECT account_id,
                 unnest(generate_series(min(@utc(closed_ts)::DATE), max(@utc(closed_ts)::DATE), INTERVAL 1 DAY))::DATE
                     AS pnl_date
          FROM dollar_results
          GROUP BY account_id)
    LEFT JOIN (SELECT account_id, @utc(closed_ts)::DATE AS pnl_date, usd FROM dollar_results)
        USING (account_id, pnl_date)
    GROUP BY ALL
)
SELECT account_id, pnl_date, records, gained::DOUBLE AS pnl_usd, total::DOUBLE AS cumulative_usd,
       (total - lag(total, 7, 0) OVER account)::DOUBLE AS trailing_7d_usd,
       (greatest(max(total) OVER account, 0) - total)::DOUBLE AS drawdown_usd
FROM (SELECT *, sum(gained) OVER (PARTITION BY account_id ORDER BY pnl_date) AS total FROM days)
WINDOW account AS (PARTITION BY account_id ORDER BY pnl_date)
