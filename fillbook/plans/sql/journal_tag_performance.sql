SELECT account_id, tag, count(*) AS pages, count(result) AS closed, count(*) FILTER (result > 0) AS wins,
       avg(result) AS mean_return, max(result) AS best_return, min(result) AS worst_return
FROM (SELECT account_id, unnest(list_distinct(tags)) AS tag,
             if(entry_price > 0 AND exit_price > 0, exit_price / entry_price - 1, NULL)
                 * CASE side WHEN 'Long' THEN 1 WHEN 'Short' THEN -1 END AS result
      FROM current_pages)
GROUP BY ALL
