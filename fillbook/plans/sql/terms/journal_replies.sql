-- The replies of journal reads, and whether each belongs to its account's newest complete read.
SELECT *, poll_ts = max(poll_ts) FILTER (complete) OVER (PARTITION BY account_id) AS is_current
FROM replies
WHERE source = 'journal_responses'
