SELECT * EXCLUDE (database_id) FROM unified_journal WHERE contract_type != 'spot'
