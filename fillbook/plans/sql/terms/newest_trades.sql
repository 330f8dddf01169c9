-- Each account's newest opening trade per instrument in the history.
SELECT *
FROM stored_trades
WHERE opening
QUALIFY row_number() OVER (
    PARTITION BY account_id, contract_type, instrument ORDER BY rank_ts DESC, last_fill_id DESC, trade_ref) = 1
