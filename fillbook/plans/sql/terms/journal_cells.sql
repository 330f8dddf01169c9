-- Every property of those pages, decoded.
WITH members AS (
    SELECT * EXCLUDE (properties), unnest(json_keys(properties)) AS name, unnest(properties -> '$.*') AS sent,
           generate_subscripts(json_keys(properties), 1)::INT - 1 AS pos
    FROM journal_pages
), tagged AS (
    SELECT *,
           coalesce(@text(sent -> 'type'), if(len(json_keys(sent)) = 1, json_keys(sent)[1], NULL), 'unknown') AS type,
           sent -> 'formula' -> @text(sent -> '$.formula.type') AS result
    FROM members
)
SELECT account_id, poll_ts, complete, is_current, page_id, pos, name, type,
       CASE WHEN type = 'date' THEN @text(sent -> '$.date.start')
            WHEN type = 'select' THEN @text(sent -> '$.select.name')
            WHEN type = 'string' THEN @text(sent -> 'string')
            WHEN type = 'title'
                THEN if((sent -> 'title')::VARCHAR = '[]', 'error', @text(sent -> '$.title[0].text.content'))
            WHEN type = 'formula' THEN if(json_type(result) IN ('VARCHAR', 'OBJECT', 'ARRAY'), result ->> '$', NULL)
            WHEN type NOT IN ('number', 'checkbox', 'multi_select') THEN 'unsupported'
       END AS text_value,
       CASE type WHEN 'number' THEN @number(sent -> 'number') WHEN 'formula' THEN @number(result) END AS number_value,
       CASE (CASE type WHEN 'checkbox' THEN sent -> 'checkbox' WHEN 'formula' THEN result END)::VARCHAR
           WHEN 'true' THEN true WHEN 'false' THEN false
       END AS bool_value,
       CASE WHEN type = 'multi_select' AND json_type(sent -> 'multi_select') = 'ARRAY'
            THEN [@text(chosen -> 'name') FOR chosen IN json_extract(sent, '$.multi_select[*]')]
       END AS list_value
FROM tagged
