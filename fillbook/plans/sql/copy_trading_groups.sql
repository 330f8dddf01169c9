WITH RECURSIVE moments AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS size
    FROM (SELECT DISTINCT account_id, instrument, side, date_trunc('minute', @utc(fill_ts)) AS minute
          FROM executions
          WHERE contract_type = 'usdt_perp')
), linked AS (
    SELECT a.account_id, b.account_id AS other
    FROM moments a
    JOIN moments b USING (instrument, side, minute)
    WHERE a.account_id != b.account_id
    GROUP BY a.account_id, b.account_id, a.size, b.size
    HAVING count(*) >= 3 AND 5 * count(*) >= greatest(a.size, b.size)
), reached AS (
    SELECT account_id, account_id AS other FROM linked
    UNION
    SELECT r.account_id, l.other FROM reached r JOIN linked l ON l.account_id = r.other
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT account_id, min(other) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT account_id, count(*) AS links FROM linked GROUP BY ALL) USING (account_id)
