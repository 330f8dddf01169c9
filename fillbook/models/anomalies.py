"""Anomaly scoring of executions against market and account baselines.

The score is the Euclidean norm of five signals, each scaled to standard deviations. Location and
scale are estimated from quartiles, so outliers cannot mask themselves by skewing the baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.times import DAY, HOUR, period_number
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.runtime import materialize, run_concurrently
from fillbook.trading.fills import FILL_KEY, INSTRUMENT_KEY, ExecutionSource, executions

# Maps each signal to the reason reported when it is the strongest.
SIGNALS = {
    "price_signal": "off_market_price",
    "size_signal": "unusual_size",
    "hour_signal": "unusual_hour",
    "coin_signal": "unusual_coin",
    "pace_signal": "unusual_pace",
}

_TIME_BUCKET_SIZE = 3 * HOUR
_BUCKETS_PER_DAY = DAY // _TIME_BUCKET_SIZE
_BUCKET_KEYS = ["account_id", "coin", "day", "watch"]

# Standard deviation floors for daily log price, full-history log price, and an account's log trade size.
_DAY_SPREAD = 0.03
_HISTORY_SPREAD = 0.2
_SIZE_SPREAD = 0.5
# Days with fewer executions than this fall back to the full-history price baseline.
_SPARSE_DAY_THRESHOLD = 3
# Account baselines are smoothed with a prior equivalent to this many typical executions.
_PRIOR_WEIGHT = 5


def score_fill_anomalies(
    fills: ExecutionSource, review_threshold: float = 5.0
) -> DataFrame:
    """Return every execution with its signals, ``score``, main ``reason`` and ``needs_review`` flag."""
    trades = materialize(
        executions(
            fills, "instrument", "coin", "price", "dollar_value", "fill_ts"
        ).withColumns(
            {
                "price": F.col("price").cast("double"),
                "dollar_value": F.col("dollar_value").cast("double"),
                "day": period_number("fill_ts", DAY),
                "watch": F.pmod(
                    period_number("fill_ts", _TIME_BUCKET_SIZE), _BUCKETS_PER_DAY
                ),
            }
        )
    )
    price_baselines, account_baselines = run_concurrently(
        trades.sparkSession,
        lambda: _compute_price_baselines(trades),
        lambda: _compute_account_baselines(trades),
    )
    strongest_signal = F.greatest(
        *(
            F.expr(f"struct({name} AS size, '{reason}' AS reason)")
            for name, reason in SIGNALS.items()
        )
    )
    return (
        join_skewed(
            join_skewed(trades, price_baselines, [*INSTRUMENT_KEY, "day"]),
            account_baselines,
            _BUCKET_KEYS,
        )
        .withColumns(
            {
                "price_signal": _robust_z_score("price", "prices"),
                "size_signal": _robust_z_score("dollar_value", "sizes"),
            }
        )
        .select(
            *FILL_KEY,
            "instrument",
            "fill_ts",
            "price",
            "dollar_value",
            *SIGNALS,
            F.sqrt(sum(F.col(signal) ** 2 for signal in SIGNALS)).alias("score"),
            strongest_signal["reason"].alias("reason"),
        )
        .withColumn("needs_review", F.col("score") > review_threshold)
    )


def _compute_price_baselines(trades: DataFrame) -> DataFrame:
    """Compute the ``prices`` baseline per instrument and day, falling back to the full history on sparse days."""
    day_baseline = _robust_log_stats("price", _DAY_SPREAD).alias("own")
    daily_stats = trades.groupBy(*INSTRUMENT_KEY, "day").agg(
        F.count("*").alias("fills"), day_baseline
    )
    history_stats = trades.groupBy(*INSTRUMENT_KEY).agg(
        _robust_log_stats("price", _HISTORY_SPREAD).alias("history")
    )
    baseline_sql = f"if(fills >= {_SPARSE_DAY_THRESHOLD}, own, history) AS prices"
    return materialize_lookup(
        daily_stats.join(history_stats, INSTRUMENT_KEY).selectExpr(
            *INSTRUMENT_KEY, "day", baseline_sql
        )
    )


def _compute_account_baselines(trades: DataFrame) -> DataFrame:
    """Compute the account's ``sizes`` baseline and activity signals per account, coin, day and time bucket.

    Each day is compared with the account's other days, so a burst cannot inflate its own baseline.
    The windows run over aggregated buckets, so partition size is bounded by the number of days and coins.
    """
    min_stddev = _SIZE_SPREAD + _PRIOR_WEIGHT / F.count("*")
    size_stats = trades.groupBy("account_id").agg(
        _robust_log_stats("dollar_value", min_stddev).alias("sizes")
    )

    def count_fills(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy("account_id", *partition_cols))

    def count_distinct(column: str) -> Column:
        return F.size(F.collect_set(column).over(Window.partitionBy("account_id")))

    other_day_fills = count_fills() - count_fills("day")

    def score_rarity(column: str, cardinality: Column | int) -> Column:
        """Score how far the row's coin or time bucket falls below a uniform share on the account's other days."""
        share_ratio = (
            (count_fills(column) - count_fills("day", column)) * cardinality
            + _PRIOR_WEIGHT
        ) / (other_day_fills + _PRIOR_WEIGHT)
        return F.sqrt(2 * F.greatest(-F.log(share_ratio), F.lit(0.0)))

    log_pace_ratio = F.log2(
        count_fills("day") * count_distinct("day") / (other_day_fills + _PRIOR_WEIGHT)
    )
    buckets = trades.groupBy(*_BUCKET_KEYS).count().join(size_stats, "account_id")
    return materialize_lookup(
        buckets.select(
            *_BUCKET_KEYS,
            "sizes",
            score_rarity("watch", _BUCKETS_PER_DAY).alias("hour_signal"),
            score_rarity("coin", count_distinct("coin")).alias("coin_signal"),
            F.greatest(log_pace_ratio - 1, F.lit(0.0)).alias("pace_signal"),
        )
    )


def _robust_log_stats(value_col: str, min_stddev: Column | float) -> Column:
    """Aggregate log values into their median and a standard deviation estimated from the nearer quartile."""
    quartiles = F.percentile_approx(F.log(value_col), [0.25, 0.5, 0.75])
    stddev = F.least(quartiles[1] - quartiles[0], quartiles[2] - quartiles[1]) / 0.6745
    return F.struct(
        quartiles[1].alias("level"),
        F.greatest(stddev, F.lit(min_stddev)).alias("spread"),
    )


def _robust_z_score(value_col: str, baseline_col: str) -> Column:
    return F.expr(
        f"abs(ln({value_col}) - {baseline_col}.level) / {baseline_col}.spread"
    )
