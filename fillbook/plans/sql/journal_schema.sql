SELECT account_id, name, type, count(*) AS pages, min(pos) AS first_pos,
       (size - sum(count(*)) OVER named)::BIGINT AS missing_pages, count(*) OVER named > 1 AS conflicting
FROM journal_cells
JOIN (SELECT account_id, count(*) AS size FROM journal_pages WHERE is_current GROUP BY ALL) USING (account_id)
WHERE is_current
GROUP BY account_id, name, type, size
WINDOW named AS (PARTITION BY account_id, name)
