SELECT @utc(poll_ts)::DATE AS poll_date, account_id, feed, count(*) AS responses, count(DISTINCT poll_ts) AS polls,
       max(landed_ts) AS last_landed_ts, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       coalesce(sum(('0x' || left(sha256(body), 8))::BIGINT), 0)::BIGINT AS checksum
FROM (SELECT DISTINCT * FROM poll_responses)
GROUP BY ALL
