"""Closed profit and loss (PnL) as reported by the venue."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.feeds.records import closed_pnl_records
from fillbook.feeds.responses import POLL_KEY, get_complete_polls, select_replies
from fillbook.functions.times import to_micros
from fillbook.markets import INVERSE
from fillbook.operators.joins import join_skewed
from fillbook.operators.temporal import as_of_join
from fillbook.trading.positions import (
    SNAPSHOT_POSITION_KEY,
    POSITION_KEY,
    get_open_symbols_by_poll,
    get_current_open_symbols,
)

ORDER_KEY = [*POSITION_KEY, "order_id"]


def get_pnl_for_symbols(
    closed_pnl: DataFrame, symbols: str | Iterable[str]
) -> DataFrame:
    """Return the distinct PnL records for one or more symbols."""
    symbol_list = [symbols] if isinstance(symbols, str) else list(symbols or ())
    if not any(symbol_list):
        raise ValueError("name at least one symbol")
    return closed_pnl.filter(F.col("symbol").isin(symbol_list)).distinct()


def get_polled_pnl_for_open_symbols(checked_responses: DataFrame) -> DataFrame:
    """Return the PnL records from complete polls for symbols with an open position in the same poll."""
    replies = select_replies(checked_responses)
    open_symbols = get_open_symbols_by_poll(replies).join(
        get_complete_polls(checked_responses), POLL_KEY
    )
    return join_skewed(
        closed_pnl_records(replies), open_symbols, SNAPSHOT_POSITION_KEY, "left_semi"
    )


def get_pnl_for_current_positions(
    closed_pnl: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the distinct stored PnL records for symbols that are open in each account's latest snapshot."""
    return join_skewed(
        closed_pnl, get_current_open_symbols(snapshots), POSITION_KEY, "left_semi"
    ).distinct()


def with_first_closed_pnl(
    closing_fills: DataFrame, closed_pnl: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``pnl_id``, ``closed_ts`` and ``pnl`` from the order's first PnL record at or after each fill, within ``tolerance``.

    Negating the timestamps turns this forward lookup into a backward as-of join.
    """
    pnl_records = closed_pnl.filter("order_id IS NOT NULL").selectExpr(
        *ORDER_KEY,
        "-unix_micros(closed_ts) AS _ago",
        "~pnl_id AS _lowest_last",
        "struct(pnl_id, closed_ts, pnl) AS result",
    )
    fills = closing_fills.withColumn("_ago", -F.unix_micros("fill_ts"))
    return (
        as_of_join(
            fills, pnl_records, ORDER_KEY, "_ago", "result", ties=["_lowest_last"]
        )
        .withColumn(
            "result",
            F.expr(
                f"if(unix_micros(result.closed_ts) + _ago <= {to_micros(tolerance)}, result, NULL)"
            ),
        )
        .select(*closing_fills.columns, "result.*")
    )


def convert_pnl_to_usd(closed_pnl: DataFrame, *columns: str) -> DataFrame:
    """Return distinct records with their id, account, close time, ``usd`` PnL and the given columns.

    Inverse contracts settle in coins, which are valued at the exit price. Rows with a null ``usd`` are dropped.
    """
    usd_expr = f"if(contract_type = '{INVERSE.contract_type}', pnl * avg_exit_price, pnl) AS usd"
    return (
        closed_pnl.selectExpr("pnl_id", "account_id", "closed_ts", usd_expr, *columns)
        .filter("usd IS NOT NULL")
        .distinct()
    )
