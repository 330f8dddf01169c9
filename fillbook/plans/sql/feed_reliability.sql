WITH requests AS (
    SELECT feed, poll_ts, count(*) AS responses, count(fault) AS failures, bool_or(fault IS NULL) AS answered,
           first(fault IS NOT NULL ORDER BY response_id) AS failed_at_first
    FROM responses
    WHERE source = 'poll_responses'
    GROUP BY account_id, poll_ts, feed, contract_type, symbol, page
)
SELECT feed, timezone('UTC', date_trunc('hour', @utc(poll_ts))) AS hour_ts, count(*) AS requests,
       sum(responses)::BIGINT AS responses, sum(failures)::BIGINT AS failed_responses,
       count(*) FILTER (failed_at_first) AS first_failures,
       count(*) FILTER (answered AND failed_at_first) AS recovered_requests,
       count(*) FILTER (NOT answered) AS lost_requests
FROM requests
GROUP BY ALL
