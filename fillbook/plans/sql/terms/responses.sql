-- The distinct responses of venues and journals, each with the first thing that keeps it from being good.
-- DuckDB accepts trailing commas, NaN and Infinity, which JSON does not.
SELECT *,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) OR NOT regexp_matches(body, '^\s*\{') THEN 'bad_json'
            WHEN regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN 'bad_json'
       END AS fault
FROM (SELECT DISTINCT 'poll_responses' AS source, * FROM poll_responses
      UNION ALL BY NAME
      SELECT DISTINCT 'journal_responses' AS source, * FROM journal_responses)
