"""Mark-to-market valuation of positions, using prices from all accounts' fills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.values import PRODUCT_TYPE, sum_or_zero, total_times_price
from fillbook.markets import INVERSE, LINEAR, SPOT, Market
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.temporal import as_of_join
from fillbook.runtime import materialize
from fillbook.trading.fills import (
    FILL_ORDER,
    HOLDING_KEY,
    INSTRUMENT_KEY,
    ExecutionSource,
    executions,
    executions_with_copies,
)
from fillbook.trading.positions import IS_OPEN, parse_positions


def compute_unrealized_pnl(snapshots: DataFrame, fills: ExecutionSource) -> DataFrame:
    """Compute each open position's unrealized PnL at its symbol's last traded price as of the snapshot."""
    positions = parse_positions(snapshots).filter(IS_OPEN).distinct()
    mark_prices = executions_with_copies(
        fills, "instrument", "price", "fill_ts"
    ).selectExpr(
        "contract_type",
        "instrument AS symbol",
        "fill_ts AS poll_ts",
        "fill_id",
        "account_id",
        "struct(price AS mark_price, fill_ts AS mark_ts) AS mark",
    )
    pnl_sql = f"""
        CASE side WHEN 'Buy' THEN 1 WHEN 'Sell' THEN -1 END * double(size) * double(mark.mark_price - entry_price)
        / if(entry_price > 0, if(contract_type = '{INVERSE.contract_type}', entry_price, 1), NULL) AS unrealized_usd
    """
    join_keys = ["contract_type", "symbol"]
    marked_positions = as_of_join(
        positions,
        mark_prices,
        join_keys,
        on="poll_ts",
        value="mark",
        ties=["fill_id", "account_id"],
    )
    return marked_positions.selectExpr(*positions.columns, "mark.*", pnl_sql)


def mark_holdings_to_market(trades: DataFrame) -> DataFrame:
    """Return each account's ``net`` quantity per instrument and its exact ``usd`` value at the last traded price.

    ``trades`` are executions with instrument, coin, signed quantity, price and time. They are scanned
    only once, since an instrument's latest fill can be derived from the latest fill of each holding.
    """
    holdings = materialize(
        trades.groupBy(*HOLDING_KEY, "coin").agg(
            F.sum("signed_quantity").alias("net"),
            F.max(F.struct(*FILL_ORDER, "price")).alias("last"),
        )
    )
    prices = holdings.groupBy(*INSTRUMENT_KEY).agg(
        F.expr("max(last).price AS last_price")
    )
    is_usd_denominated = F.col("contract_type") == INVERSE.contract_type
    usd = F.when(is_usd_denominated, F.col("net").cast(PRODUCT_TYPE)).otherwise(
        total_times_price("net", "last_price")
    )
    return join_skewed(holdings, materialize_lookup(prices), INSTRUMENT_KEY).select(
        *HOLDING_KEY, "coin", "net", usd.alias("usd")
    )


def compute_exposures(fills: ExecutionSource) -> DataFrame:
    """Compute USD exposure by market for each account and coin with nonzero holdings, and flag hedged ones."""
    legs = {"inverse_usd": INVERSE, "linear_usd": LINEAR, "spot_usd": SPOT}

    def sum_market_exposure(market: Market) -> Column:
        return sum_or_zero(
            F.when(F.col("contract_type") == market.contract_type, F.col("usd"))
        ).cast(PRODUCT_TYPE)

    def sum_legs_sql(template: str) -> str:
        inverse, linear, spot = (template.format(leg) for leg in legs)
        return f"CAST({inverse} + {linear} AS {PRODUCT_TYPE}) + {spot}"

    return (
        mark_holdings_to_market(
            executions(
                fills, "instrument", "coin", "signed_quantity", "price", "fill_ts"
            )
        )
        .filter("net != 0")
        .groupBy("account_id", "coin")
        .agg(*(sum_market_exposure(market).alias(leg) for leg, market in legs.items()))
        .selectExpr(
            "*",
            f"{sum_legs_sql('{}')} AS net_usd",
            f"{sum_legs_sql('abs({})')} AS gross_usd",
            f"least({', '.join(legs)}) < 0 AND greatest({', '.join(legs)}) > 0 AS hedged",
        )
    )
