-- The pages of each read, as first listed.
SELECT account_id, poll_ts, complete, is_current, element ->> 'id' AS page_id,
       @iso_time(element ->> 'created_time') AS created_ts,
       @iso_time(element ->> 'last_edited_time') AS edited_ts,
       if(json_type(element -> 'properties') = 'OBJECT', element -> 'properties', '{}') AS properties
FROM (SELECT * EXCLUDE (body, elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS pos
      FROM journal_replies)
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, poll_ts, page_id ORDER BY page, response_id, pos) = 1
