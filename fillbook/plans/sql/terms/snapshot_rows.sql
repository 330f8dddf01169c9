-- The distinct rows of the position snapshots, typed.
SELECT * REPLACE (@amount(size) AS size, @amount(position_value) AS position_value,
                  @amount(entry_price) AS entry_price),
       poll_ts = max(poll_ts) OVER (PARTITION BY account_id) AS newest,
       dense_rank() OVER (PARTITION BY account_id ORDER BY poll_ts) AS snapshot_no
FROM (SELECT DISTINCT * FROM position_snapshots)
