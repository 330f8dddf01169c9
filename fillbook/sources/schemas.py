"""Explicit schemas for the input tables and for outputs consumed by other systems. No schema is inferred."""

from fillbook.markets import MARKETS

POLL_ENVELOPE_SCHEMA = (
    "response_id bigint, account_id bigint, feed string, contract_type string, symbol string, "
    "poll_ts timestamp, page int, status int, body string, landed_ts timestamp"
)
JOURNAL_ENVELOPE_SCHEMA = "response_id bigint, account_id bigint, poll_ts timestamp, page int, status int, body string"

TRADE_RECORD_TYPE = (
    "struct<trade_ref: string, side: string, price: double, quantity: decimal(28,8), "
    "exec_value: decimal(28,8), fee: decimal(28,8), trade_ts: timestamp>"
)

JOURNAL_ENTRIES_SCHEMA = (
    "account_id bigint, poll_ts timestamp, contract_type string, name string, asset string, entry_price double, "
    "entry_date string, side string, market string, exchange string, "
    "trade_ref string, trade_side string, trade_ts timestamp, database_id string"
)

LEDGER_SCHEMA = (
    "contract_type string, account_id bigint, fill_id string, order_id string, instrument string, coin string, "
    "side string, price decimal(18,8), quantity decimal(18,8), fee decimal(18,8), closed_size decimal(18,8), "
    "dollar_value decimal(37,16), dollar_fee decimal(37,16), opening boolean, liquidation boolean, "
    "fill_ts timestamp, fill_date date"
)

# Metadata stored with each fill in a merged history: the poll that supplied the current version, if any,
# and the dates of previous versions.
MERGE_COLUMNS = {"poll_ts": "timestamp", "earlier_dates": "array<date>"}

TABLE_SCHEMAS = {
    "poll_responses": POLL_ENVELOPE_SCHEMA,
    "journal_responses": JOURNAL_ENVELOPE_SCHEMA,
    "journal_patches": "patch_id bigint, account_id bigint, patch_ts timestamp, body string",
    "last_logged": f"account_id bigint, state_key string, poll_ts timestamp, record {TRADE_RECORD_TYPE}",
    "trader_accounts": "account_id bigint, database_id string",
    "position_snapshots": (
        "account_id bigint, poll_ts timestamp, contract_type string, pos int, symbol string, "
        "side string, size string, position_value string, entry_price string"
    ),
    "closed_pnl": (
        "pnl_id bigint, account_id bigint, contract_type string, symbol string, order_id string, side string, "
        "closed_size decimal(28,8), avg_entry_price decimal(18,8), avg_exit_price decimal(18,8), "
        "pnl decimal(18,8), leverage int, closed_ts timestamp"
    ),
    **{
        market.feed: f"account_id bigint, {', '.join(f'{name} string' for name in market.fields)}, landed_ts timestamp"
        for market in MARKETS
    },
}
