SELECT account_id, date_trunc('month', @utc(closed_ts))::DATE AS month_start, count(*) AS records,
       count(*) FILTER (usd > 0) AS wins, count(*) FILTER (usd < 0) AS losses, wins / records AS win_rate,
       sum(usd)::DOUBLE AS net_usd,
       coalesce(sum(usd) FILTER (usd > 0), 0)::DOUBLE / -(sum(usd) FILTER (usd < 0))::DOUBLE AS profit_factor,
       median(usd::DOUBLE) AS median_usd, min(usd)::DOUBLE AS worst_usd,
       rank() OVER (PARTITION BY month_start ORDER BY sum(usd) DESC) AS month_rank
FROM dollar_results
GROUP BY account_id, month_start
