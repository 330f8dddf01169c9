"""Approximate monitoring metrics from mergeable sketches: tasks shuffle fixed-size summaries instead of rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.times import seconds_between, utc_date
from fillbook.sources.tables import FillTables
from fillbook.trading.fills import (
    INSTRUMENT_KEY,
    ExecutionSource,
    deduplicate_fills,
    executions,
    union_raw_fills,
)

# 2 ** 14 HyperLogLog buckets give a standard error of about 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def estimate_active_accounts(
    fills: ExecutionSource, trailing_days: int = 30
) -> DataFrame:
    """Estimate the distinct active accounts per coin and day, both for that day and over the trailing window."""
    trailing_window = (
        Window.partitionBy("coin")
        .orderBy(F.unix_date("fill_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return (
        executions(fills, "coin", "fill_ts")
        .groupBy("coin", utc_date("fill_ts").alias("fill_date"))
        .agg(
            F.count("*").alias("executions"),
            F.hll_sketch_agg("account_id", _HLL_BITS).alias("sketch"),
        )
        .withColumns(
            {
                "accounts": F.hll_sketch_estimate("sketch"),
                "trailing_accounts": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(trailing_window)
                ),
            }
        )
        .drop("sketch")
    )


def estimate_fill_size_quantiles(fills: ExecutionSource) -> DataFrame:
    """Estimate the p50, p90 and p99 execution value in USD per instrument."""
    usd = F.col("dollar_value").cast("double")
    return (
        executions(fills, "instrument", "dollar_value")
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("executions"),
            F.percentile_approx(usd, [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "usd"
            ),
            F.max("dollar_value").alias("max_usd"),
        )
        .selectExpr(
            *INSTRUMENT_KEY,
            "executions",
            "usd[0] AS p50_usd",
            "usd[1] AS p90_usd",
            "usd[2] AS p99_usd",
            "max_usd",
        )
    )


def compute_ingestion_delays(
    fills: FillTables, late_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Per contract type and day of arrival, how long after their own time the fills landed."""
    delay = seconds_between("fill_ts", "landed_ts")
    return (
        deduplicate_fills(union_raw_fills(fills), "fill_ts", "landed_ts")
        .filter("fill_ts IS NOT NULL")
        .groupBy("contract_type", utc_date("landed_ts").alias("landed_date"))
        .agg(
            F.count("*").alias("fills"),
            F.count_if(delay > late_threshold.total_seconds()).alias("late_fills"),
            F.percentile_approx(delay, [0.5, 0.99], _PERCENTILE_ACCURACY).alias(
                "seconds"
            ),
            F.max(delay).alias("max_seconds"),
        )
        .selectExpr(
            "* EXCEPT (seconds)",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p99_seconds",
        )
    )


def find_heavy_hitter_accounts(
    fills: ExecutionSource, min_share: float = 0.02
) -> DataFrame:
    """Find accounts with at least ``min_share`` of an instrument's executions; some just below it may be included.

    The frequent-items sketch is sized to keep the count error under a fifth of that share.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    return (
        executions(fills, "instrument")
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("total"),
            F.expr(
                f"approx_top_k(account_id, {top_k}, {max_items_tracked}) AS leaders"
            ),
        )
        .selectExpr(
            *INSTRUMENT_KEY, "inline(leaders) AS (account_id, executions)", "total"
        )
        .filter(F.col("executions") >= F.col("total") * (0.75 * min_share))
    )
