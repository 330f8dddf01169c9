-- One row per element that a venue's reply lists.
SELECT * EXCLUDE (element), if(feed = 'positions', element -> 'data', element) AS record
FROM (SELECT * EXCLUDE (body, elements), unnest(elements) AS element, generate_subscripts(elements, 1)::INT - 1 AS pos
      FROM replies
      WHERE source = 'poll_responses')
