WITH polls AS (
    SELECT DISTINCT account_id, poll_ts, complete,
           if(feed IN ('spot_fills', 'accounts'), 'spot', 'derivatives') AS venue
    FROM attempts
    WHERE source = 'poll_responses'
), gaps AS (
    SELECT account_id, venue, lag(poll_ts) OVER (PARTITION BY account_id, venue ORDER BY poll_ts) AS gap_start,
           poll_ts AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM polls
    WHERE complete
)
SELECT *,
       (SELECT count(*) FROM polls p
        WHERE p.account_id = g.account_id AND p.venue = g.venue AND p.poll_ts > gap_start AND p.poll_ts < gap_end)
           AS failed_polls
FROM gaps g
WHERE gap_seconds > 600
