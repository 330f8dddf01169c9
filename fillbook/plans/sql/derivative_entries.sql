SELECT * FROM newest_entries WHERE contract_type != 'spot'
