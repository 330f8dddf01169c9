SELECT * EXCLUDE (fills, updated_ts), @utc(exec_ts)::DATE AS exec_date_utc,
       strftime(@utc(exec_ts), '%H:%M:%S') AS exec_time_utc, fills, closed_size = 0 AS opening
FROM stream_inverse_trades
