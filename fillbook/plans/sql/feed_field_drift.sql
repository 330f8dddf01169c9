SELECT feed, field, count(*) AS records, count(*) FILTER (json_type(sent) = 'NULL') AS "nulls",
       total - count(*) AS absent, min(poll_ts) AS first_seen, max(poll_ts) AS last_seen
FROM (SELECT feed, poll_ts, total, unnest(json_keys(record)) AS field, unnest(record -> '$.*') AS sent
      FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS total FROM listings WHERE json_type(record) = 'OBJECT'))
GROUP BY feed, field, total
