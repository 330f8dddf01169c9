WITH RECURSIVE original AS (
    SELECT account_id, list({name: name, source_name: name, added_type: NULL::VARCHAR, pages: pages}) AS properties
    FROM (SELECT account_id, name, count(*) AS pages FROM journal_cells WHERE is_current GROUP BY ALL)
    GROUP BY account_id
), patches AS (
    SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY patch_ts, patch_id) AS step,
           json_keys(sent)[1] AS target, (sent -> '$.*')[1] AS change, json_keys(change) AS settings,
           @text(change -> 'name') AS new_name
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) -> 'properties' AS sent FROM journal_patches)
    WHERE len(json_keys(sent)) = 1
), patched AS (
    SELECT account_id, 0 AS step, coalesce(properties, []) AS properties
    FROM (SELECT DISTINCT account_id FROM journal_replies WHERE complete)
    LEFT JOIN original USING (account_id)
    UNION ALL
    SELECT p.account_id, p.step,
           CASE WHEN json_type(change) = 'NULL' THEN [one FOR one IN properties IF one.name != target]
                WHEN settings = ['name'] AND NOT list_contains(taken, new_name)
                    THEN [struct_update(one, name := if(one.name = target, new_name, one.name)) FOR one IN properties]
                WHEN len(settings) = 1 AND settings != ['name'] AND NOT list_contains(taken, target)
                    THEN list_append(properties, {name: target, source_name: NULL, added_type: settings[1], pages: 0})
                ELSE properties END
    FROM (SELECT *, [one.name FOR one IN properties] AS taken FROM patched) so_far
    JOIN patches p ON p.account_id = so_far.account_id AND p.step = so_far.step + 1
)
SELECT account_id, unnest(arg_max(properties, step), recursive := true) FROM patched GROUP BY account_id
