SELECT * EXCLUDE (database_id) FROM stream_unified_journal WHERE contract_type != 'spot'
