SELECT account_id, poll_ts, page_id, created_ts, edited_ts, json_keys(properties) AS property_names FROM journal_pages
