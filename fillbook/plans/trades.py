"""Batch queries for trades, positions and closed PnL over the stored history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fillbook.functions.times import utc_date, utc_time_of_day
from fillbook.jobs.history import (
    quarantine_faulty_fills,
    roll_up_spot_fills,
    update_ledger,
)
from fillbook.markets import INVERSE, LINEAR, SPOT
from fillbook.operators.rows import conform_to_schema
from fillbook.runtime import new_scratch_path
from fillbook.sources.tables import read_fills, read_table
from fillbook.trading import positions, results, trades
from fillbook.trading.fills import FILL_KEY

WATCHED_SYMBOLS = ("ZORVUSD", "QUAMUSD", "ZORVUSDT")

# Mappings from each exchange's column names to the common trade columns.
DERIVATIVE_COLUMN_MAPPING = {
    "symbol": "instrument",
    "cross_seq": "trade_ref",
    "exec_price": "price",
    "exec_qty": "quantity",
    "exec_fee": "fee",
    "exec_ts": "trade_ts",
    "last_exec_ts": "rank_ts",
}
SPOT_COLUMN_MAPPING = {
    "order_id": "trade_ref",
    "product_id": "instrument",
    "size": "quantity",
    "commission": "fee",
    "first_ts": "trade_ts",
}

INVERSE_TRADE_SCHEMA = """account_id bigint, symbol string, cross_seq string, side string, exec_price double, exec_qty double,
    exec_value double, exec_fee double, closed_size double, exec_ts timestamp, last_exec_ts timestamp"""


def inverse_trades(
    spark: SparkSession,
    folder: str,
    exec_type: str = "Trade",
    symbols: str | Iterable[str] | None = None,
) -> DataFrame:
    """Aggregate inverse fills of the given execution type into trades, with totals and a value-weighted price."""
    fills = trades.filter_by_instruments(
        read_table(spark, folder, INVERSE.feed), INVERSE, symbols
    )
    return conform_to_schema(
        _with_date_and_time(trades.aggregate_inverse_trades(fills, exec_type)),
        f"{INVERSE_TRADE_SCHEMA}, exec_date_utc date, exec_time_utc string, fills bigint, opening boolean",
        **DERIVATIVE_COLUMN_MAPPING,
    )


def linear_opening_fills(
    spark: SparkSession, folder: str, symbols: str | Iterable[str] | None = None
) -> DataFrame:
    """Return the linear fills that open or increase a position."""
    fills = trades.get_linear_opening_fills(
        trades.filter_by_instruments(
            read_table(spark, folder, LINEAR.feed), LINEAR, symbols
        )
    )
    return conform_to_schema(
        _with_date_and_time(fills.withColumnRenamed("fill_ts", "trade_ts")),
        """account_id bigint, fill_id string, order_id string, symbol string, side string, exec_price double,
        exec_qty double, exec_value double, exec_fee double, exec_ts timestamp, exec_date_utc date,
        exec_time_utc string""",
        **DERIVATIVE_COLUMN_MAPPING,
    )


def spot_orders(spark: SparkSession, folder: str, side: str | None = None) -> DataFrame:
    """Aggregate spot fills by order and day, optionally filtered to one side."""
    orders = roll_up_spot_fills(
        read_table(spark, folder, SPOT.feed),
        new_scratch_path(spark, "quarantine"),
        side,
    )
    return conform_to_schema(
        orders.withColumn("first_time", utc_time_of_day("trade_ts")),
        """account_id bigint, order_id string, product_id string, side string, order_date date, price double,
        size double, commission double, first_ts timestamp, first_time string, fills bigint""",
        **SPOT_COLUMN_MAPPING,
    )


def recent_spot_orders(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the ``count`` most recent spot buy orders for each account."""
    return conform_to_schema(
        trades.get_most_recent_trades(
            trades.get_stored_trades(read_fills(spark, folder, [SPOT])), count
        ),
        """account_id bigint, recency int, order_id string, product_id string,
        price double, size double, commission double, first_ts timestamp""",
        **SPOT_COLUMN_MAPPING,
    )


def trade_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's trades across both exchanges, ranked newest first."""
    return conform_to_schema(
        trades.rank_trades_by_recency(
            trades.get_stored_trades(read_fills(spark, folder))
        ),
        """account_id bigint, recency bigint, contract_type string, instrument string, trade_ref string, side string,
        price double, quantity double, fee double, trade_ts timestamp, rank_ts timestamp""",
    )


def open_positions(
    spark: SparkSession, folder: str, symbol: str | None = None
) -> DataFrame:
    """Return one open position per snapshot and symbol, optionally filtered to one symbol."""
    return conform_to_schema(
        positions.get_open_positions(
            positions.parse_positions(read_table(spark, folder, "position_snapshots")),
            symbol,
        ),
        """account_id bigint, poll_ts timestamp, contract_type string, symbol string, pos int, side string,
        size double, position_value double, entry_price double""",
    )


def open_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each account currently has open positions, and in which symbols."""
    latest_snapshots = positions.get_latest_snapshots(
        read_table(spark, folder, "position_snapshots")
    )
    return positions.summarize_open_symbols(positions.parse_positions(latest_snapshots))


def position_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each position's holding periods from the snapshots."""
    return conform_to_schema(
        positions.build_position_episodes(
            read_table(spark, folder, "position_snapshots")
        ),
        """account_id bigint, contract_type string, symbol string, first_ts timestamp, side string,
        last_ts timestamp, ended_ts timestamp, snapshots bigint, peak_value double""",
    )


def closed_pnl_for_symbols(
    spark: SparkSession, folder: str, symbols: str | Iterable[str] = WATCHED_SYMBOLS
) -> DataFrame:
    """Return the closed PnL records of all accounts for one or more symbols."""
    return conform_to_schema(
        results.get_pnl_for_symbols(read_table(spark, folder, "closed_pnl"), symbols),
        """pnl_id bigint, account_id bigint, contract_type string, symbol string, order_id string, side string,
        closed_size double, avg_entry_price double, avg_exit_price double, pnl double, leverage int,
        closed_ts timestamp""",
    )


def validate_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each missing, unparsable or invalid field in the stored fills."""
    quarantine_table = quarantine_faulty_fills(
        spark, read_fills(spark, folder), new_scratch_path(spark, "quarantine")
    )
    return quarantine_table.read().selectExpr(*FILL_KEY, "inline(faults)")


def fill_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build a single cleaned, typed ledger of the executions on both exchanges, with dollar values."""
    return conform_to_schema(
        update_ledger(
            spark, read_fills(spark, folder), new_scratch_path(spark, "ledger")
        ).executions(),
        """contract_type string, account_id bigint, fill_id string, order_id string, instrument string, coin string,
        side string, price double, quantity double, dollar_value double, dollar_fee double, liquidation boolean,
        fill_ts timestamp, fill_date date""",
    )


def _with_date_and_time(trades_df: DataFrame) -> DataFrame:
    return trades_df.withColumns(
        {
            "exec_date_utc": utc_date("trade_ts"),
            "exec_time_utc": utc_time_of_day("trade_ts"),
        }
    )
