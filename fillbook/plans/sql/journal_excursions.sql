SELECT p.account_id, page_id, asset, p.side, entry_ts, exit_ts, count(fill_id) AS executions,
       if(p.side = 'Long', max(price), min(price))::DOUBLE AS best_price,
       if(p.side = 'Long', min(price), max(price))::DOUBLE AS worst_price
FROM (SELECT *, @iso_time(entry_date[:19] || 'Z') AS entry_ts, @iso_time(exit_date[:19] || 'Z') AS exit_ts
      FROM current_pages) p
LEFT JOIN executions ON instrument = asset AND fill_ts BETWEEN entry_ts AND exit_ts
WHERE asset IS NOT NULL AND p.side IN ('Long', 'Short') AND entry_ts <= exit_ts
GROUP BY p.account_id, page_id, asset, p.side, entry_ts, exit_ts
