SELECT account_id, page_id, name, type, text_value, number_value, bool_value, list_value
FROM journal_cells
WHERE is_current
