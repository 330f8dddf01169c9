"""Market prices and execution quality metrics derived from all accounts' fills."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_number,
    period_start,
)
from fillbook.functions.values import (
    PRODUCT_TYPE,
    from_product_sum,
    mean_price,
    product_sum,
    ratio,
)
from fillbook.journal.entries import (
    ENTRY_PROPERTIES,
    EXIT_PROPERTIES,
    parse_timestamp_prefix,
)
from fillbook.journal.pages import PAGE_KEY, with_properties
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.ordered import last_non_null, ordered_groups
from fillbook.operators.ranges import range_extremes
from fillbook.operators.rows import with_columns_evaluated_once
from fillbook.operators.temporal import (
    SWEEP_ORDER,
    null_unless_probe,
    sum_active,
    collapse_self_sweep_events,
    build_self_sweep_events,
)
from fillbook.runtime import materialize
from fillbook.trading.fills import (
    FILL_KEY,
    FILL_ORDER,
    HOLDING_KEY,
    INSTRUMENT_KEY,
    ExecutionSource,
    executions,
)


def build_ohlcv_bars(fills: ExecutionSource, interval: timedelta = HOUR) -> DataFrame:
    """Build OHLCV bars with a weighted mean price for each instrument and interval that has executions."""
    sort_key = F.struct(*FILL_ORDER)
    # Spark uses a sort-based aggregate here, which is fastest with a high-cardinality first grouping key.
    return (
        executions(fills, "instrument", "price", "quantity", "dollar_value", "fill_ts")
        .groupBy(period_start("fill_ts", interval).alias("bar_ts"), *INSTRUMENT_KEY)
        .agg(
            F.min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", sort_key).alias("close_price"),
            mean_price("price", "quantity").alias("mean_price"),
            from_product_sum(
                product_sum("dollar_value"), lambda total: total.cast("double")
            ).alias("volume_usd"),
            F.count("*").alias("executions"),
        )
        .withColumn(
            "mean_price",
            F.expr(
                "least(greatest(mean_price, double(low_price)), double(high_price))"
            ),
        )
        .withColumn(
            "previous_close",
            F.lag("close_price").over(
                Window.partitionBy(*INSTRUMENT_KEY).orderBy("bar_ts")
            ),
        )
    )


def compute_slippage(fills: ExecutionSource, lookback: timedelta = HOUR) -> DataFrame:
    """Compare each opening execution's price with other accounts' VWAP over the ``lookback`` window.

    One sweep sums all fills and another the account's own; their exact difference gives the peer totals.
    """
    trades = executions(
        fills, "instrument", "is_buy", "opening", "price", "quantity", "fill_ts"
    )

    def to_events(df: DataFrame) -> DataFrame:
        fill_micros = F.unix_micros("fill_ts")
        events = build_self_sweep_events(
            df,
            F.when(F.col("opening"), fill_micros),
            fill_micros,
            fill_micros + to_micros(lookback),
        )
        return events.withColumn("fill_id", null_unless_probe("fill_id"))

    totals = {
        "fills": sum_active(F.lit(1)),
        "size": sum_active("quantity"),
        "value": sum_active(F.expr("price * quantity")),
    }
    probe_totals = null_unless_probe(
        F.expr(f"struct(fills, size, CAST(value AS {PRODUCT_TYPE}) AS value)")
    )
    for name, keys in {"market": INSTRUMENT_KEY, "own": HOLDING_KEY}.items():
        sweep_rows = (
            ordered_groups(trades, keys, SWEEP_ORDER, to_events)
            .running(**totals)
            .rows()
        )
        trades = collapse_self_sweep_events(
            sweep_rows.withColumn(name, probe_totals).drop(*totals), "opening"
        )

    peer_price = ratio(
        F.expr("market.value - own.value"), F.expr("market.size - own.size")
    )
    return (
        trades.filter("opening")
        .withColumns(
            {"peers": F.expr("market.fills - own.fills"), "peer_price": peer_price}
        )
        .withColumn(
            "cost_ratio", F.expr("if(is_buy, price / peer_price, peer_price / price)")
        )
        .select(*FILL_KEY, "instrument", "price", "peers", "peer_price", "cost_ratio")
    )


def compute_markouts(
    fills: ExecutionSource, horizons_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """For each opening execution and horizon, return the last traded price and the move in the trader's favour.

    Every execution emits a price event for its instrument. Opening executions also emit a probe event at
    the end of each horizon, which performs an as-of lookup of the latest price.
    """
    horizons_sql = ", ".join(str(int(minutes)) for minutes in horizons_minutes)
    trades = executions(fills, "instrument", "is_buy", "opening", "price", "fill_ts")

    def to_events(df: DataFrame) -> DataFrame:
        exploded_horizons = F.expr(
            f"explode(if(opening, array(NULL, {horizons_sql}), array(NULL)))"
        )
        return df.withColumn("horizon_minutes", exploded_horizons).selectExpr(
            "* EXCEPT (opening)",
            f"unix_micros(fill_ts) + coalesce(horizon_minutes, 0) * {to_micros(MINUTE)}L AS at",
            "horizon_minutes IS NOT NULL AS asks",
        )

    return (
        ordered_groups(
            trades, INSTRUMENT_KEY, ["at", "asks", "fill_id", "account_id"], to_events
        )
        .running(last=last_non_null(F.expr("if(asks, NULL, struct(fill_ts, price))")))
        .derive(later_price="if(last.fill_ts > fill_ts, last.price, NULL)")
        .rows()
        .filter("asks")
        .withColumn(
            "move",
            ratio(
                F.expr("if(is_buy, later_price - price, price - later_price)"), "price"
            ),
        )
        .select(
            *FILL_KEY, "horizon_minutes", "instrument", "price", "later_price", "move"
        )
    )


def compute_price_excursions(pages: DataFrame, fills: ExecutionSource) -> DataFrame:
    """For each journal page with an entry and an exit, return the best and worst prices traded in between."""
    journal_trades = with_properties(
        pages,
        asset=ENTRY_PROPERTIES["asset"],
        side=ENTRY_PROPERTIES["side"],
        entry_ts=ENTRY_PROPERTIES["entry_date"],
        exit_ts=EXIT_PROPERTIES["exit_date"],
    )
    holding_periods = materialize(
        with_columns_evaluated_once(
            journal_trades,
            entry_ts=parse_timestamp_prefix("entry_ts"),
            exit_ts=parse_timestamp_prefix("exit_ts"),
        )
        .filter(
            "asset IS NOT NULL AND side IN ('Long', 'Short') AND entry_ts <= exit_ts"
        )
        .select(*PAGE_KEY, "asset", "side", "entry_ts", "exit_ts")
        .withColumns(
            {"first": _time_bucket("entry_ts"), "last": _time_bucket("exit_ts")}
        )
    )
    trade_prices = executions(fills, "instrument", "price", "fill_ts").select(
        F.col("instrument").alias("asset"),
        _time_bucket("fill_ts").alias("at"),
        F.col("price").alias("value"),
    )
    join_keys = ["asset", "first", "last"]
    extremes = range_extremes(
        holding_periods.select(*join_keys).distinct(), trade_prices, ["asset"]
    )
    return join_skewed(
        holding_periods, materialize_lookup(extremes), join_keys
    ).selectExpr(
        *holding_periods.drop("first", "last").columns,
        "facts AS executions",
        "if(side = 'Long', high, low) AS best_price",
        "if(side = 'Long', low, high) AS worst_price",
    )


def _time_bucket(ts_column: str) -> Column:
    """Bucket a timestamp as on a second (even) or between two (odd). Journal dates only have second precision."""
    return 2 * period_number(ts_column, SECOND) + (
        period_start(ts_column, SECOND) != F.col(ts_column)
    ).cast("int")
