WITH steps AS (
    SELECT *, lag(poll_ts) OVER (PARTITION BY account_id ORDER BY poll_ts) AS previous_ts
    FROM (SELECT DISTINCT account_id, poll_ts FROM journal_replies WHERE complete)
    QUALIFY previous_ts IS NOT NULL
), one_sided AS (
    SELECT s.*, page_id, if(max(p.poll_ts) = s.poll_ts, 'added', 'removed') AS change
    FROM steps s
    JOIN journal_pages p ON p.account_id = s.account_id AND p.poll_ts IN (s.poll_ts, s.previous_ts)
    GROUP BY s.account_id, s.poll_ts, s.previous_ts, page_id
    HAVING count(*) = 1
), differences AS (
    SELECT s.*, page_id, name, type, text_value, number_value, bool_value, list_value
    FROM steps s
    JOIN journal_cells c ON c.account_id = s.account_id AND c.poll_ts IN (s.poll_ts, s.previous_ts)
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT account_id, poll_ts, page_id, previous_ts, change, []::VARCHAR[] AS changed_properties FROM one_sided
UNION ALL
SELECT account_id, poll_ts, page_id, previous_ts, 'edited', list(DISTINCT name ORDER BY name)
FROM differences
ANTI JOIN one_sided USING (account_id, poll_ts, page_id)
GROUP BY ALL
