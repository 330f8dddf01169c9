"""Polling coverage reports: missed trades, duplicate logging and detection latency.

A poll yields one candidate per instrument: the latest trade the venue reported at that time. These
reports measure the resulting gaps, to help tune the poll interval and decide when to backfill. Trades
made before an account's first complete poll are treated as historical and excluded from all reports.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.feeds.responses import POLL_KEY, get_complete_polls, select_replies
from fillbook.functions.times import seconds_between, utc_date
from fillbook.operators.joins import join_skewed
from fillbook.operators.ordered import running_max, ordered_groups
from fillbook.operators.rows import first_per_key
from fillbook.runtime import materialize
from fillbook.trading.candidates import build_candidates, aggregate_polled_trades
from fillbook.trading.fills import HOLDING_KEY, INSTRUMENT_KEY
from fillbook.trading.trades import ACCOUNT_KEY, TRADE_KEY, order_date, price_trades

# A spot order that spans midnight counts as a separate trade on each day.
_TRADE_KEY = [*ACCOUNT_KEY, *TRADE_KEY, "order_date"]


def find_missed_trades(validated_responses: DataFrame) -> DataFrame:
    """Return the first occurrence of each opening trade that was in a complete poll but never became a candidate.

    ``reason`` is ``superseded`` if that poll had another candidate for the instrument, and
    ``position_closed`` if it had none.
    """
    polls = materialize(get_complete_polls(validated_responses))
    opening_trades = materialize(
        aggregate_polled_trades(select_replies(validated_responses)).filter("opening")
    )
    candidates = materialize(
        _with_order_date(build_candidates(validated_responses)).select(
            "poll_ts", *_TRADE_KEY
        )
    )

    first_seen = first_per_key(
        join_skewed(opening_trades, polls, POLL_KEY, "left_semi"),
        _TRADE_KEY,
        ["poll_ts", "first_listed"],
    )
    candidate_keys = candidates.select(*_TRADE_KEY).distinct()
    missed = join_skewed(
        _filter_after_first_poll(first_seen, polls),
        candidate_keys,
        _TRADE_KEY,
        "left_anti",
    )
    superseding = candidates.select(
        *POLL_KEY, *INSTRUMENT_KEY, F.lit("superseded").alias("reason")
    )
    return price_trades(
        join_skewed(missed, superseding, [*POLL_KEY, *INSTRUMENT_KEY], "left")
    ).fillna({"reason": "position_closed"})


def find_stale_candidates(validated_responses: DataFrame) -> DataFrame:
    """Return candidates that are older than an earlier poll's candidate, with the lag in seconds.

    These occur when the venue serves stale data. The journal then logs the old trade again, and
    logs the newer one again once the venue catches up.
    """
    candidates = build_candidates(validated_responses).select(
        *POLL_KEY, *TRADE_KEY, "rank_ts"
    )
    return (
        ordered_groups(candidates, HOLDING_KEY, ["poll_ts"])
        .running(newest_ts=running_max("rank_ts"))
        .rows()
        .filter("rank_ts < newest_ts")
        .withColumn("behind_seconds", seconds_between("rank_ts", "newest_ts"))
    )


def compute_detection_latencies(
    validated_responses: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Per contract type and day, how long after a trade's first fill the first poll that offered it had landed."""
    candidates = _with_order_date(build_candidates(validated_responses))
    trades = candidates.groupBy(*_TRADE_KEY).agg(
        *(F.min(column).alias(column) for column in ("trade_ts", "arrival"))
    )
    latency = seconds_between("trade_ts", "arrival")
    return (
        _filter_after_first_poll(trades, get_complete_polls(validated_responses))
        .groupBy("contract_type", utc_date("trade_ts").alias("trade_date"))
        .agg(
            F.count("*").alias("trades"),
            F.count_if(latency > late_threshold.total_seconds()).alias("late_trades"),
            F.avg(latency).alias("mean_seconds"),
            F.max(latency).alias("max_seconds"),
        )
    )


def _with_order_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("order_date", order_date("trade_ts"))


def _filter_after_first_poll(trades: DataFrame, polls: DataFrame) -> DataFrame:
    first_polls = polls.groupBy(*ACCOUNT_KEY).agg(
        F.min("poll_ts").alias("polled_since")
    )
    return (
        join_skewed(trades, first_polls, ACCOUNT_KEY)
        .filter("trade_ts > polled_since")
        .drop("polled_since")
    )
