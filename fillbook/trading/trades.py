"""Aggregate fills into trades.

Each market defines a trade differently:

inverse
    the fills of one match and side, with prices weighted by coin value. It is ranked by its last fill,
    and is an opening trade only if it contains no closing fill.
linear
    a single fill. Fills that close a position are excluded unless requested.
spot
    the fills of one order on one day, at their unweighted mean price. It is ranked by its first fill.

One aggregation handles all three, for the stored history, polls and streams. A trade has these columns:

``contract_type``, ``instrument``, ``trade_ref``, ``side``
    the trade key; ``trade_ref`` is the match number, the fill id or the order id
``price``, ``entry_price``
    the unrounded mean price, and the mean price as displayed in the journal
``quantity``, ``exec_value``, ``fee``, ``closed_size``, ``fills``
    exact totals
``trade_ts``, ``rank_ts``
    the reported timestamp, taken from the first fill, and the timestamp used to rank by recency
``opening``
    whether the trade only opens or adds to a position
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.entries import mean_entry_price
from fillbook.functions.times import utc_date
from fillbook.functions.values import from_product_sum, product_sum, ratio
from fillbook.markets import (
    AMOUNT_FIELDS,
    INVERSE,
    LINEAR,
    SPOT,
    Market,
    case_by_market,
)
from fillbook.operators.ordered import ordered_groups, row_number
from fillbook.operators.rows import first_per_key, top_per_key, union_all
from fillbook.sources.tables import FillTables
from fillbook.trading.fills import (
    HOLDING_KEY,
    INSTRUMENT_KEY,
    IS_INVERSE,
    IS_SPOT,
    union_raw_fills,
    parse_fills,
)

ACCOUNT_KEY = ("account_id",)
TRADE_KEY = [*INSTRUMENT_KEY, "trade_ref", "side"]

_TRADE_REF = case_by_market({INVERSE: "cross_seq", LINEAR: "fill_id", SPOT: "order_id"})
_IS_USABLE = case_by_market(
    {
        INVERSE: "cross_seq IS NOT NULL AND side IS NOT NULL",
        LINEAR: "exec_type = 'Trade'",
        SPOT: " AND ".join(
            f"{name} IS NOT NULL"
            for name in ("order_id", "side", "price", "quantity", "fee")
        ),
    }
)
_IS_LINEAR_CLOSE = f"contract_type = '{LINEAR.contract_type}' AND NOT closed_size <=> 0"
_PRICE_WEIGHT = f"if({IS_INVERSE}, exec_value, 1)"
_SUM_COLUMNS = ("quantity", "exec_value", "fee", "closed_size")


def filter_by_instruments(
    fills: DataFrame, market: Market, instruments: str | Iterable[str] | None
) -> DataFrame:
    """Filter a market's stored fills to one or more instruments. ``None`` keeps all fills."""
    if instruments is None:
        return fills
    return fills.filter(
        F.col(market.instrument).isin(
            [instruments] if isinstance(instruments, str) else [*instruments]
        )
    )


def filter_by_exec_type(fills: DataFrame, exec_type: str) -> DataFrame:
    """Drop inverse fills whose execution type is not ``exec_type``."""
    return fills.filter(_build_fill_filter(exec_type, None))


def select_trade_fills(
    raw_fills: DataFrame,
    exec_type: str = "Trade",
    spot_side: str | None = SPOT.buy,
    linear_closes: bool = False,
    besides: str = "false",
) -> DataFrame:
    """Parse raw fills, keep those that belong to a trade and add their ``trade_ref``.

    Rows matching the SQL predicate ``besides`` are also parsed and bypass the filters.
    """
    is_usable = f"instrument IS NOT NULL AND fill_ts IS NOT NULL AND {_IS_USABLE}"
    if not linear_closes:
        is_usable += f" AND NOT ({_IS_LINEAR_CLOSE})"
    return (
        parse_fills(
            raw_fills.filter(_build_fill_filter(exec_type, spot_side) | F.expr(besides))
        )
        .filter(f"{is_usable} OR {besides}")
        .withColumn("trade_ref", F.expr(_TRADE_REF))
    )


def order_date(timestamp_column: str) -> Column:
    """Return the UTC date that is part of a spot trade's grouping key, or null for other markets."""
    return F.when(F.expr(IS_SPOT), utc_date(timestamp_column))


def aggregate_trade_totals(
    fills: DataFrame,
    group_keys: Sequence[str] = ACCOUNT_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate :func:`select_trade_fills` rows by ``group_keys`` and trade; ``also`` lists additional aggregates.

    Decimal division is slow, so pricing is deferred to :func:`price_trades`, after the trades are filtered.
    """
    # An unparsable amount counts as 0 in an inverse trade, but stays null in a linear one.
    sums = (
        F.expr(f"coalesce(sum({name}), if({IS_INVERSE}, 0, NULL)) AS {name}")
        for name in _SUM_COLUMNS
    )
    return (
        fills.groupBy(
            *group_keys, *TRADE_KEY, order_date("fill_ts").alias("order_date")
        )
        .agg(
            product_sum(F.expr(f"price * {_PRICE_WEIGHT}")).alias("weighted_prices"),
            F.expr(f"sum(if(price IS NULL, NULL, {_PRICE_WEIGHT})) AS weight"),
            *sums,
            F.expr("count(*) AS fills"),
            F.expr("min(fill_ts) AS trade_ts"),
            F.expr(f"if({IS_SPOT}, min(fill_ts), max(fill_ts)) AS rank_ts"),
            *also,
        )
        .withColumn(
            "opening", F.expr(f"if({IS_SPOT}, side = '{SPOT.buy}', closed_size = 0)")
        )
    )


def price_trades(totals: DataFrame) -> DataFrame:
    """Compute ``price`` and ``entry_price`` from aggregated trade totals."""
    price = from_product_sum("weighted_prices", lambda total: ratio(total, "weight"))
    price_inputs = ("weighted_prices", "weight")
    return totals.withColumns(
        {"price": price, "entry_price": mean_entry_price(*price_inputs)}
    ).drop(*price_inputs)


def get_latest_opening_trades(
    totals: DataFrame,
    tie_breakers: Sequence[Column | str],
    group_keys: Sequence[str] = ACCOUNT_KEY,
) -> DataFrame:
    """Select and price the latest opening trade per group and instrument, resolving ties by ``tie_breakers``."""
    return price_trades(
        first_per_key(
            totals.filter("opening"),
            [*group_keys, *INSTRUMENT_KEY],
            [F.desc("rank_ts"), *tie_breakers],
        )
    )


def get_stored_trades(
    fills: FillTables,
    exec_type: str = "Trade",
    spot_side: str | None = SPOT.buy,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return trades from the fill history: by default all inverse trades, opening linear fills and spot buy orders."""
    return price_trades(
        aggregate_trade_totals(
            _deduplicate_trade_fills(
                select_trade_fills(union_raw_fills(fills), exec_type, spot_side)
            ),
            also=also,
        )
    )


def get_all_trades(fills: FillTables) -> DataFrame:
    """Return all opening and closing trades in the fill history, on both sides."""
    return price_trades(
        aggregate_trade_totals(
            _deduplicate_trade_fills(
                select_trade_fills(
                    union_raw_fills(fills), spot_side=None, linear_closes=True
                )
            )
        )
    )


def aggregate_inverse_trades(
    inverse_fills: DataFrame, exec_type: str = "Trade"
) -> DataFrame:
    """Aggregate stored inverse fills of one execution type by symbol, match number and side."""
    return get_stored_trades({INVERSE: inverse_fills}, exec_type=exec_type)


def get_linear_opening_fills(linear_fills: DataFrame) -> DataFrame:
    """Return the stored linear fills that open or add to a position, parsed and deduplicated."""
    return _deduplicate_trade_fills(
        select_trade_fills(union_raw_fills({LINEAR: linear_fills})), "order_id"
    )


def aggregate_spot_orders(spot_fills: DataFrame, side: str | None = None) -> DataFrame:
    """Aggregate stored spot fills by order and ``order_date``, optionally filtered to one side."""
    return get_stored_trades({SPOT: spot_fills}, spot_side=side)


def get_latest_stored_opening_trades(fills: FillTables) -> DataFrame:
    """Return the latest opening trade per account and instrument in the fill history.

    Ties are broken by the highest fill id for derivative trades and the lowest order id for spot orders.
    """

    def get_latest_for_market(market: Market) -> DataFrame:
        trade_fills = select_trade_fills(union_raw_fills({market: fills[market]}))
        if market is LINEAR:
            # Each linear fill is a complete trade, so all but the latest can be dropped before any shuffle.
            return price_trades(
                aggregate_trade_totals(
                    first_per_key(
                        trade_fills, HOLDING_KEY, [F.desc("fill_ts"), F.desc("fill_id")]
                    )
                )
            )
        if market is SPOT:
            return get_latest_opening_trades(
                aggregate_trade_totals(_deduplicate_trade_fills(trade_fills)),
                ["trade_ref"],
            )
        totals = aggregate_trade_totals(
            _deduplicate_trade_fills(trade_fills),
            also=[F.max("fill_id").alias("last_fill_id")],
        )
        return get_latest_opening_trades(totals, [F.desc("last_fill_id")]).drop(
            "last_fill_id"
        )

    return union_all(map(get_latest_for_market, fills))


def get_traded_instruments(trades: DataFrame) -> DataFrame:
    """Return the distinct instruments traded by each account."""
    return trades.select(*ACCOUNT_KEY, *INSTRUMENT_KEY).distinct()


def get_most_recent_trades(trades: DataFrame, limit: int = 5) -> DataFrame:
    """Return each account's latest ``limit`` trades, ranked from 1 in ``recency``."""
    return top_per_key(
        trades,
        ACCOUNT_KEY,
        [F.desc("rank_ts"), "trade_ref", *INSTRUMENT_KEY, "side"],
        limit,
        "recency",
    )


def rank_trades_by_recency(trades: DataFrame) -> DataFrame:
    """Return all trades with their price, quantity, fee and per-account ``recency`` rank, where 1 is the latest."""
    value_columns = ("price", "quantity", "fee", "trade_ts", "rank_ts")
    trades_with_age = trades.selectExpr(
        *ACCOUNT_KEY, *TRADE_KEY, *value_columns, "-unix_micros(rank_ts) AS _age"
    )
    return (
        ordered_groups(trades_with_age, ACCOUNT_KEY, ["_age", *TRADE_KEY])
        .running(recency=row_number())
        .rows()
        .drop("_age")
    )


def _build_fill_filter(exec_type: str, spot_side: str | None) -> Column:
    exec_type_filter = ~F.expr(IS_INVERSE) | (F.col("exec_type") == exec_type)
    return (
        exec_type_filter
        if spot_side is None
        else exec_type_filter & (~F.expr(IS_SPOT) | (F.col("side") == spot_side))
    )


def _deduplicate_trade_fills(fills: DataFrame, *also: str) -> DataFrame:
    return fills.select(
        *ACCOUNT_KEY, "fill_id", *TRADE_KEY, *AMOUNT_FIELDS, "fill_ts", *also
    ).distinct()
