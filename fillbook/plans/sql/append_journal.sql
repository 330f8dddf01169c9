SELECT * FROM newest_entries LEFT JOIN trader_accounts USING (account_id)
