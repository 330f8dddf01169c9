"""Approximate, numerical and ML queries, whose results are validated against bounds rather than exact values."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.analytics import returns, sketches
from fillbook.journal.pages import PAGE_KEY
from fillbook.markets import SPOT
from fillbook.models import anomalies, outcomes, segments, setups
from fillbook.operators.rows import conform_to_schema
from fillbook.plans.inputs import read_current_pages, read_executions
from fillbook.runtime import materialize
from fillbook.sources.tables import read_fills, read_table

# Models are trained on data before this cutoff and score the remaining rows.
TRAINING_END = datetime(2023, 3, 1, tzinfo=timezone.utc)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active accounts per coin, daily and over the trailing 30 days."""
    active_accounts = sketches.estimate_active_accounts(
        read_executions(spark, folder), trailing_days=30
    )
    return active_accounts.withColumnRenamed("trailing_accounts", "accounts_30d")


def approx_fill_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fill size quantiles in USD for each instrument."""
    return conform_to_schema(
        sketches.estimate_fill_size_quantiles(read_executions(spark, folder)),
        """contract_type string, instrument string, executions bigint,
        p50_usd double, p90_usd double, p99_usd double, max_usd double""",
    )


def approx_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How near to real time the fills arrive, per contract type and day."""
    return conform_to_schema(
        sketches.compute_ingestion_delays(read_fills(spark, folder)),
        """contract_type string, landed_date date, fills bigint, late_fills bigint,
        p50_seconds double, p99_seconds double, max_seconds double""",
    )


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter accounts with approximately 2% or more of an instrument's executions."""
    return sketches.find_heavy_hitter_accounts(read_executions(spark, folder))


def growth_optimal_stake(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trader's Kelly stake: the capital multiple that maximizes compound growth over their closed trades."""
    return returns.compute_kelly_stakes(read_table(spark, folder, "closed_pnl"))


def spot_money_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each spot trader's money-weighted daily rate of return."""
    rates = returns.compute_money_weighted_returns(
        read_executions(spark, folder, [SPOT])
    )
    return conform_to_schema(
        rates, "account_id bigint, flows bigint, end_value double, daily_rate double"
    )


def trader_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster traders into five segments by activity, fill size, intensity and spot usage."""
    return segments.with_segments(
        segments.build_trader_profiles(read_executions(spark, folder))
    )


def trade_outcome_model(
    spark: SparkSession, folder: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on trades closed before ``training_end`` and predict the win probability of later trades."""
    closed_pnl = (
        read_table(spark, folder, "closed_pnl").filter("pnl IS NOT NULL").distinct()
    )
    is_training = F.col("closed_ts") < training_end
    predictions = outcomes.with_win_probability(
        closed_pnl.filter(~is_training), outcomes.fit(closed_pnl.filter(is_training))
    )
    return predictions.selectExpr(
        "pnl_id", "account_id", "pnl > 0 AS won", "win_probability"
    )


def journal_setup_model(
    spark: SparkSession, folder: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on labelled pages created before ``training_end`` and predict a Setup for the other pages with notes."""
    pages_with_notes = materialize(
        setups.select_pages_with_notes(read_current_pages(spark, folder))
    )
    is_training = F.isnotnull("setup") & F.coalesce(
        F.col("created_ts") < training_end, F.lit(False)
    )
    predictions = setups.with_suggestions(
        pages_with_notes.filter(~is_training),
        setups.fit(pages_with_notes.filter(is_training)),
    )
    return predictions.select(*PAGE_KEY, "setup", "suggested", "confidence")


def unusual_fill_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each execution's anomaly score relative to its market and trader, with the main reason."""
    return anomalies.score_fill_anomalies(read_executions(spark, folder))
