"""Kelly stakes and money-weighted returns. Neither has a closed form, so both use root finding per account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.analytics.valuation import mark_holdings_to_market
from fillbook.functions.times import DAY, to_micros
from fillbook.functions.values import PRODUCT_TYPE, ratio
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.roots import find_roots
from fillbook.operators.rows import union_all
from fillbook.runtime import materialize, materialize_and_aggregate
from fillbook.trading.fills import ExecutionSource, executions

_ACCOUNT_KEY = ["account_id"]
# Relative tolerance for the rounding error left when returns that cancel exactly are summed as doubles.
_SUM_TOLERANCE = 1e-14
# A balance within this many dollars of 0 is treated as having no sign.
_ZERO_TOLERANCE_USD = 1e-6


def compute_kelly_stakes(
    closed_pnl: DataFrame,
    min_records: int = 5,
    max_stake: float = 10.0,
    max_loss: float = 0.99,
) -> DataFrame:
    """Compute the multiple of capital that maximizes compound growth over each account's closed trades (Kelly, 1956).

    The stake is capped at ``max_stake`` and never loses more than ``max_loss`` of the capital on one trade.
    Mean log growth is concave in the stake, so the optimum is at a bound or where the derivative is 0.
    """
    gain = F.expr(
        "if(side = 'Sell', avg_exit_price - avg_entry_price, avg_entry_price - avg_exit_price)"
    )
    returns = materialize(
        closed_pnl.filter(
            "avg_entry_price > 0 AND avg_exit_price > 0 AND side IN ('Buy', 'Sell')"
        )
        .select("pnl_id", "account_id", ratio(gain, "avg_entry_price").alias("r"))
        .distinct()
    )
    upper_bound = F.least(
        F.lit(max_stake), F.when(F.min("r") < 0, -max_loss / F.min("r"))
    )
    accounts = (
        returns.groupBy(*_ACCOUNT_KEY)
        .agg(
            F.count("*").alias("records"),
            upper_bound.alias("max_stake"),
            (F.sum("r") > _SUM_TOLERANCE * F.sum(F.abs("r"))).alias("has_edge"),
        )
        .filter(F.col("records") >= min_records)
    )

    def log_growth_slope(stake: Column) -> Column:
        return F.col("r") / (1 + stake * F.col("r"))

    def add_account_metric(account_stats: DataFrame, metric: Column) -> DataFrame:
        return (
            join_skewed(returns, materialize_lookup(account_stats), _ACCOUNT_KEY)
            .groupBy(*account_stats.columns)
            .agg(metric)
        )

    accounts = materialize(
        add_account_metric(
            accounts, (F.sum(log_growth_slope(F.col("max_stake"))) < 0).alias("peaks")
        )
    )
    brackets = accounts.filter("has_edge AND peaks").selectExpr(
        *_ACCOUNT_KEY, "0D AS low", "max_stake AS high", "records AS terms"
    )
    stakes = accounts.join(
        find_roots(returns, brackets, _ACCOUNT_KEY, log_growth_slope),
        _ACCOUNT_KEY,
        "left",
    ).selectExpr(
        *_ACCOUNT_KEY,
        "records",
        "max_stake",
        "if(has_edge, coalesce(root, max_stake), 0D) AS stake",
    )
    return add_account_metric(
        stakes, F.expr("greatest(exp(avg(log1p(stake * r))), 1D) AS growth")
    )


def compute_money_weighted_returns(
    spot_fills: ExecutionSource, max_rate: float = 0.05
) -> DataFrame:
    """Compute each account's daily internal rate of return (IRR) from its spot cash flows and ending holdings value.

    The period ends at the last execution across all accounts. The rate is null unless the balance changes
    sign between ``-max_rate`` and ``max_rate``.
    """
    trades, end_micros = materialize_and_aggregate(
        executions(
            spot_fills, "instrument", "coin", "signed_quantity", "price", "fill_ts"
        ),
        F.max(F.unix_micros("fill_ts")),
    )
    trade_flows = trades.selectExpr(
        *_ACCOUNT_KEY,
        f"({end_micros} - unix_micros(fill_ts)) / {to_micros(DAY)} AS days",
        "-signed_quantity * price AS usd",
    )
    end_values = mark_holdings_to_market(trades).selectExpr(
        *_ACCOUNT_KEY, "0D AS days", "usd", "usd AS end_value"
    )
    # Cash flows with the same timestamp, including the end value, are netted exactly before casting to double.
    cash_flows = materialize(
        union_all([trade_flows, end_values])
        .groupBy(*_ACCOUNT_KEY, "days")
        .agg(
            F.sum("usd").cast("double").alias("usd"),
            F.expr("count_if(end_value IS NULL) AS flows"),
            F.sum("end_value").cast(PRODUCT_TYPE).alias("end_value"),
        )
    )
    max_flow_ages = cash_flows.groupBy(*_ACCOUNT_KEY).agg(
        F.expr("max(if(usd != 0, days, 0)) AS oldest")
    )
    terms = join_skewed(cash_flows, materialize_lookup(max_flow_ages), _ACCOUNT_KEY)

    def scaled_future_value(rate: Column) -> Column:
        """Return a cash flow's contribution to the balance, scaled by the oldest flow's growth to avoid overflow."""
        return F.col("usd") * F.exp(
            rate * F.least("days", "oldest")
            - F.greatest(rate, F.lit(0.0)) * F.col("oldest")
        )

    def balance_sign_at(rate: float) -> Column:
        balance = F.sum(scaled_future_value(F.lit(rate)))
        return F.when(
            F.abs(balance)
            > _ZERO_TOLERANCE_USD * F.exp(-max(rate, 0) * F.max("oldest")),
            F.signum(balance),
        )

    accounts = materialize(
        terms.groupBy(*_ACCOUNT_KEY).agg(
            F.sum("flows").alias("flows"),
            F.sum("end_value").alias("end_value"),
            (balance_sign_at(-max_rate) != balance_sign_at(max_rate)).alias("crosses"),
        )
    )
    brackets = accounts.filter("crosses").withColumns(
        {"low": F.lit(-max_rate), "high": F.lit(max_rate), "terms": F.col("flows")}
    )
    rates = find_roots(
        terms.select(*_ACCOUNT_KEY, "days", "usd", "oldest"),
        brackets,
        _ACCOUNT_KEY,
        scaled_future_value,
    )
    return accounts.join(rates, _ACCOUNT_KEY, "left").selectExpr(
        *_ACCOUNT_KEY, "flows", "end_value", "root AS daily_rate"
    )
