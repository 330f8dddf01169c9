"""Queries exposing each intermediate step from raw exchange response to journal entry, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.feeds import records
from fillbook.feeds.responses import JOURNAL_REQUEST_KEY, select_replies
from fillbook.functions import entries as spelling
from fillbook.functions.times import utc_date, utc_text, utc_time_of_day
from fillbook.jobs.journaling import JournalTables
from fillbook.journal.entries import entries
from fillbook.journal.pages import extract_pages
from fillbook.markets import AMOUNT_FIELDS, DERIVATIVES, INVERSE, SPOT, Market
from fillbook.operators.rows import conform_to_schema
from fillbook.plans.inputs import read_checked_journals, read_checked_polls
from fillbook.plans.journaling import ENTRY_SCHEMA, RECORD_SCHEMA
from fillbook.plans.trades import DERIVATIVE_COLUMN_MAPPING
from fillbook.runtime import new_scratch_path
from fillbook.sources.tables import read_fills, read_table
from fillbook.trading import changes, positions, results, trades
from fillbook.trading.candidates import build_candidates
from fillbook.trading.fills import (
    deduplicate_fills,
    union_raw_fills,
    with_unparsed_amounts,
)
from fillbook.trading.validation import require_parsable_amounts

_FILL = "contract_type string, account_id bigint, fill_id string"
_TRADE_SCHEMA = "account_id bigint, contract_type string, instrument string, trade_ref string, side string, trade_ts timestamp"
_PRICED_TRADE_SCHEMA = (
    f"{_TRADE_SCHEMA}, price double, quantity double, fee double, fills bigint"
)
_MATCH_SCHEMA = "account_id bigint, symbol string, cross_seq string, side string"
_ACCOUNT_ENTRY_SCHEMA = f"account_id bigint, contract_type string, {ENTRY_SCHEMA}"


def scan_journal_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages listed in each journal response, with their property names in source order."""
    pages = extract_pages(
        select_replies(read_checked_journals(spark, folder), JOURNAL_REQUEST_KEY)
    )
    return pages.selectExpr(
        "* EXCEPT (properties)",
        "coalesce(map_keys(properties), array()) AS property_names",
    )


def scan_primary_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first wallet from each landed spot wallet listing."""
    return records.extract_wallet_listings(
        select_replies(read_checked_polls(spark, folder))
    )


def position_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll's open positions, keeping the last open position listed for each symbol."""
    position_records = records.position_records(
        select_replies(read_checked_polls(spark, folder))
    )
    return conform_to_schema(
        positions.get_open_positions(position_records),
        """account_id bigint, poll_ts timestamp, contract_type string, symbol string, side string,
        size double, position_value double, entry_price double""",
    )


def closed_pnl_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored closed PnL records for all symbols that each account currently holds."""
    closed_pnl = read_table(spark, folder, "closed_pnl")
    snapshots = read_table(spark, folder, "position_snapshots")
    return conform_to_schema(
        results.get_pnl_for_current_positions(closed_pnl, snapshots),
        """pnl_id bigint, account_id bigint, contract_type string, symbol string, order_id string, side string,
        closed_size double, pnl double, closed_ts timestamp""",
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast derivative fill amounts to numbers, keeping non-numeric text in ``unparsed``."""
    raw_fills = with_unparsed_amounts(
        union_raw_fills(read_fills(spark, folder, DERIVATIVES))
    )
    return conform_to_schema(
        deduplicate_fills(raw_fills, *AMOUNT_FIELDS, "unparsed"),
        f"""{_FILL}, price double, quantity double, exec_value double, fee double, closed_size double,
        unparsed array<string>""",
    )


def cast_spot_amounts(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return spot fills with a numeric price, size and commission. With ``strict``, any other fill raises an error."""
    amount_columns = ("price", "quantity", "fee")
    fills = deduplicate_fills(
        union_raw_fills(read_fills(spark, folder, [SPOT])), *amount_columns
    )
    return conform_to_schema(
        require_parsable_amounts(fills, amount_columns, strict),
        f"{_FILL}, price double, quantity double, fee double",
    )


def split_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each derivative fill's epoch seconds to a timestamp, UTC date and time of day."""
    return _read_fill_times(spark, folder, *DERIVATIVES)


def split_iso_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each spot fill's ISO time into a timestamp, UTC date and time of day."""
    return _read_fill_times(spark, folder, SPOT)


def filter_exec_type(
    spark: SparkSession, folder: str, exec_type: str = "Trade"
) -> DataFrame:
    """Return the inverse fills with the given execution type."""
    raw_fills = trades.filter_by_exec_type(
        union_raw_fills(read_fills(spark, folder, [INVERSE])), exec_type
    )
    fills = deduplicate_fills(
        raw_fills, "instrument", "side", "price", "quantity", "fill_ts"
    )
    return conform_to_schema(
        fills,
        f"{_FILL}, instrument string, side string, price double, quantity double, fill_ts timestamp",
    )


def inverse_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact totals and first fill timestamp of each inverse trade."""
    return conform_to_schema(
        _read_trades(spark, folder, INVERSE),
        f"{_MATCH_SCHEMA}, exec_qty double, exec_value double, exec_fee double, closed_size double, exec_ts timestamp",
        **DERIVATIVE_COLUMN_MAPPING,
    )


def value_weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average price of each inverse trade, weighted by coin-denominated fill value."""
    return conform_to_schema(
        _read_trades(spark, folder, INVERSE),
        f"{_MATCH_SCHEMA}, exec_price double",
        **DERIVATIVE_COLUMN_MAPPING,
    )


def derivative_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of inverse trades and linear opening fills."""
    return conform_to_schema(
        _read_trades(spark, folder, *DERIVATIVES),
        f"{_PRICED_TRADE_SCHEMA}, opening boolean",
    )


def opening_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the derivative trades that have no closing fills."""
    return conform_to_schema(
        _read_trades(spark, folder, *DERIVATIVES).filter("opening"),
        _PRICED_TRADE_SCHEMA,
    )


def filter_side(spark: SparkSession, folder: str, side: str = SPOT.buy) -> DataFrame:
    """Return the spot orders whose side exactly matches ``side``."""
    return conform_to_schema(
        trades.aggregate_spot_orders(read_table(spark, folder, SPOT.feed), side),
        _PRICED_TRADE_SCHEMA,
    )


def traded_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spot products that each account has bought."""
    products = trades.get_traded_instruments(_read_trades(spark, folder, SPOT))
    return products.selectExpr("account_id", "instrument AS product_id")


def latest_opening_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest opening trade per account and derivative symbol."""
    return conform_to_schema(
        trades.get_latest_stored_opening_trades(read_fills(spark, folder, DERIVATIVES)),
        _PRICED_TRADE_SCHEMA,
    )


def latest_spot_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest buy order per account and spot product."""
    return conform_to_schema(
        trades.get_latest_stored_opening_trades(read_fills(spark, folder, [SPOT])),
        _PRICED_TRADE_SCHEMA,
    )


def state_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state key used to store the last logged trade, per account and traded instrument."""
    traded_instruments = trades.get_traded_instruments(_read_all_trades(spark, folder))
    return traded_instruments.withColumn(
        "state_key", spelling.state_key("contract_type", "instrument")
    )


def unlogged_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the polled candidate trades that differ from the last logged trade in the state table."""
    candidates = build_candidates(read_checked_polls(spark, folder))
    unlogged = changes.filter_unlogged_candidates(
        candidates, read_table(spark, folder, "last_logged")
    ).select("*", "record.*")
    return conform_to_schema(
        unlogged,
        f"account_id bigint, poll_ts timestamp, contract_type string, state_key string, {RECORD_SCHEMA}",
    )


def entry_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each trade's timestamp as a journal entry date."""
    trades_df = _read_all_trades(spark, folder).withColumn(
        "entry_date", utc_text("trade_ts")
    )
    return conform_to_schema(trades_df, f"{_TRADE_SCHEMA}, entry_date string")


def side_label(spark: SparkSession, folder: str) -> DataFrame:
    """Map each trade's side to its journal label."""
    trades_df = _read_all_trades(spark, folder).withColumn(
        "label", spelling.side_label("contract_type", "side")
    )
    return conform_to_schema(trades_df, f"{_TRADE_SCHEMA}, label string")


def round_entry_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade's unrounded price alongside its rounded journal entry price."""
    return conform_to_schema(
        _read_all_trades(spark, folder),
        f"{_TRADE_SCHEMA}, price double, entry_price double",
    )


def derivative_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Build a journal entry for the latest opening trade per account and derivative symbol."""
    return conform_to_schema(
        entries(
            trades.get_latest_stored_opening_trades(
                read_fills(spark, folder, DERIVATIVES)
            )
        ),
        _ACCOUNT_ENTRY_SCHEMA,
    )


def spot_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Build a journal entry for the latest buy order per account and spot product."""
    return conform_to_schema(
        entries(
            trades.get_latest_stored_opening_trades(read_fills(spark, folder, [SPOT]))
        ),
        _ACCOUNT_ENTRY_SCHEMA,
    )


def append_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Append each instrument's latest stored opening trade to a new journal and return its entries."""
    journal = JournalTables(
        spark,
        new_scratch_path(spark, "journal"),
        read_table(spark, folder, "trader_accounts"),
    )
    journal.append_unlogged(
        entries(trades.get_latest_stored_opening_trades(read_fills(spark, folder)))
    )
    return conform_to_schema(
        journal.entries.read(), f"{_ACCOUNT_ENTRY_SCHEMA}, database_id string"
    )


def _read_trades(spark: SparkSession, folder: str, *markets: Market) -> DataFrame:
    return trades.get_stored_trades(read_fills(spark, folder, markets))


def _read_all_trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades.get_all_trades(read_fills(spark, folder))


def _read_fill_times(spark: SparkSession, folder: str, *markets: Market) -> DataFrame:
    fills = deduplicate_fills(
        union_raw_fills(read_fills(spark, folder, markets)), "fill_ts"
    )
    return fills.withColumns(
        {"fill_date": utc_date("fill_ts"), "fill_time": utc_time_of_day("fill_ts")}
    )
