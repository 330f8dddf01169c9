SELECT type, count(*) AS cells, count(DISTINCT account_id) AS accounts, list(DISTINCT name ORDER BY name) AS names
FROM journal_cells
WHERE is_current AND type NOT IN ('date', 'number', 'multi_select', 'select', 'string', 'formula', 'title', 'checkbox')
GROUP BY type
