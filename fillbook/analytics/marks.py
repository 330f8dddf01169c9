"""End-of-day mark-to-market valuation of every account."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillbook.analytics.activity import get_executions_and_funding
from fillbook.functions.times import utc_date
from fillbook.functions.values import (
    PRODUCT_TYPE,
    TOTAL_TYPE,
    sum_or_zero,
    total_times_price,
)
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.rows import union_all
from fillbook.runtime import materialize
from fillbook.sources.tables import FillTables
from fillbook.trading.fills import (
    DERIVED_COLUMN_EXPRS,
    FILL_ORDER,
    HOLDING_KEY,
    INSTRUMENT_KEY,
    IS_BUY,
    IS_INVERSE,
)


def compute_daily_portfolio_values(fills: FillTables) -> DataFrame:
    """Compute cash, holdings, costs and total value per account and trading day, starting at its first execution.

    An execution exchanges its USD value for coins, which are marked at the latest price traded by any
    account. Costs are fees and funding. A trading day is one on which any account has an execution.
    Fills are pre-aggregated by holding and day, so each window partition has at most one row per day.
    """
    daily_flows = materialize(_aggregate_daily_flows(fills))
    trade_flows = daily_flows.filter("last IS NOT NULL")
    trading_days = F.lit(
        sorted(trade_flows.agg(F.collect_set("value_date")).first()[0])
    ).cast("array<date>")

    close_prices = trade_flows.groupBy(*INSTRUMENT_KEY, "value_date").agg(
        F.max("last")["price"].alias("price")
    )
    positions = trade_flows.select(
        *HOLDING_KEY,
        "value_date",
        F.sum("coins").over(_daily_window(HOLDING_KEY)).alias("coins"),
    )
    prices = materialize_lookup(
        _forward_fill(close_prices, INSTRUMENT_KEY, trading_days)
    )
    priced_positions = join_skewed(
        _forward_fill(positions, HOLDING_KEY, trading_days),
        prices,
        [*INSTRUMENT_KEY, "value_date"],
    )
    holdings = priced_positions.select(
        "account_id",
        "value_date",
        total_times_price("coins", "price").alias("holdings"),
    )

    account_window = _daily_window(["account_id"])
    return (
        union_all(
            [holdings, daily_flows.select("account_id", "value_date", "cash", "costs")]
        )
        .groupBy("account_id", "value_date")
        .agg(
            F.sum("holdings").cast(PRODUCT_TYPE).alias("holdings_usd"),
            *(F.sum(c).alias(c) for c in ("cash", "costs")),
        )
        .withColumns(
            {
                f"{name}_usd": F.sum(name).over(account_window).cast(PRODUCT_TYPE)
                for name in ("cash", "costs")
            }
        )
        .filter("holdings_usd IS NOT NULL")
        .withColumn(
            "total_usd",
            F.expr(
                f"CAST(CAST(cash_usd + holdings_usd AS {PRODUCT_TYPE}) - costs_usd AS {PRODUCT_TYPE})"
            ),
        )
        .withColumn(
            "day_usd",
            F.col("total_usd") - F.lag("total_usd", default=0).over(account_window),
        )
        .drop("cash", "costs")
    )


def _aggregate_daily_flows(fills: FillTables) -> DataFrame:
    """Aggregate net coin and cash flows, costs and the ``last`` execution per holding and day."""
    coin_quantity = (
        f"CAST(if({IS_INVERSE}, quantity / price, quantity) AS {TOTAL_TYPE})"
    )

    def signed_sum(value: str) -> Column:
        return sum_or_zero(
            F.expr(
                f"CASE WHEN NOT executed THEN NULL WHEN {IS_BUY} THEN {value} ELSE -{value} END"
            )
        )

    return (
        get_executions_and_funding(fills, "instrument", "side")
        .groupBy(*HOLDING_KEY, utc_date("fill_ts").alias("value_date"))
        .agg(
            signed_sum(coin_quantity).alias("coins"),
            (-signed_sum(DERIVED_COLUMN_EXPRS["dollar_value"])).alias("cash"),
            sum_or_zero(F.expr(DERIVED_COLUMN_EXPRS["dollar_fee"])).alias("costs"),
            F.max(F.when(F.col("executed"), F.struct(*FILL_ORDER, "price"))).alias(
                "last"
            ),
        )
    )


def _daily_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("value_date")


def _forward_fill(df: DataFrame, keys: list[str], days: Column) -> DataFrame:
    """Forward-fill each row across ``days`` until the next row with the same key."""
    intervals = df.withColumn("until", F.lead("value_date").over(_daily_window(keys)))
    covered_days = F.filter(
        days,
        lambda day: (day >= F.col("value_date"))
        & F.coalesce(day < F.col("until"), F.lit(True)),
    )
    return intervals.withColumn("value_date", F.explode(covered_days)).drop("until")
