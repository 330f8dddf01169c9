WITH paged AS (
    SELECT *, coalesce(response_id = reply_id, false) AS is_reply, if(is_reply, body, '{}') AS reply,
           CASE feed WHEN 'inverse_fills' THEN reply -> '$.result.trade_list[*]'
                     WHEN 'linear_fills' THEN reply -> '$.result.data[*]' ELSE reply -> '$.fills[*]' END AS elements,
           if(feed = 'spot_fills', (reply ->> 'has_next') = 'true', len(elements) > 0) AS goes_on
    FROM attempts
    WHERE feed IN ('inverse_fills', 'linear_fills', 'spot_fills')
), totals AS (
    SELECT min(response_id) AS response_id, account_id, poll_ts, feed, contract_type, symbol, max(page) AS last_page,
           greatest(max(page), 0) - count(DISTINCT page) FILTER (page >= 1) AS lost_pages,
           count(DISTINCT page) FILTER (reply_id IS NULL) AS failed_pages,
           flatten(list(list_distinct([element ->> 'fill_id' FOR element IN elements]))) AS repeated_fills,
           coalesce(max(page) FILTER (goes_on) = max(page), false) AS cut_short, complete
    FROM paged
    GROUP BY account_id, poll_ts, feed, contract_type, symbol, complete
), counted AS (
    SELECT * REPLACE (
        coalesce(len([n FOR n IN map_values(list_histogram(repeated_fills)) IF n > 1]), 0) AS repeated_fills)
    FROM totals
)
SELECT * FROM counted WHERE cut_short OR lost_pages > 0 OR failed_pages > 0 OR repeated_fills > 0
