SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY min(place)) AS streak_no, outcome,
       count(*) AS records, min(closed_ts) AS first_ts, max(closed_ts) AS last_ts, sum(usd)::DOUBLE AS total_usd,
       streak_no = count(*) OVER (PARTITION BY account_id) AS ongoing
FROM (SELECT *, if(usd > 0, 'win', 'loss') AS outcome,
             row_number() OVER (PARTITION BY account_id ORDER BY closed_ts, pnl_id) AS place,
             row_number() OVER (PARTITION BY account_id, usd > 0 ORDER BY closed_ts, pnl_id) AS own_place
      FROM dollar_results
      WHERE usd != 0)
GROUP BY account_id, outcome, place - own_place
