SELECT contract_type, account_id, fill_id, fill_ts, @utc(fill_ts)::DATE AS fill_date,
       strftime(@utc(fill_ts), '%H:%M:%S') AS fill_time
FROM stored_fills
WHERE contract_type != 'spot'
