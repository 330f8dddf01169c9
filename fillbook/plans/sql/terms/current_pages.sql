-- The pages of the current journals, with the usual properties as columns.
SELECT p.account_id, p.page_id, p.created_ts,
       max(text_value) FILTER (name = 'Name' AND type = 'title') AS title,
       max(text_value) FILTER (name = 'Asset' AND type = 'select') AS asset,
       max(text_value) FILTER (name = 'Side' AND type = 'select') AS side,
       max(text_value) FILTER (name = 'Market' AND type = 'select') AS market,
       max(text_value) FILTER (name = 'Exchange' AND type = 'select') AS exchange,
       max(text_value) FILTER (name = 'Setup' AND type = 'select') AS setup,
       max(text_value) FILTER (name = 'Notes' AND type = 'string') AS notes,
       max(text_value) FILTER (name = 'Entry Date' AND type = 'date') AS entry_date,
       max(text_value) FILTER (name = 'Exit Date' AND type = 'date') AS exit_date,
       max(number_value) FILTER (name = 'Entry Price' AND type = 'number') AS entry_price,
       max(number_value) FILTER (name = 'Exit Price' AND type = 'number') AS exit_price,
       max(list_value) FILTER (name = 'Tags') AS tags
FROM journal_pages p
LEFT JOIN journal_cells USING (account_id, poll_ts, page_id)
WHERE p.is_current
GROUP BY ALL
