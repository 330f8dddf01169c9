"""Rebuild the output tables of the streaming jobs by replaying stored rows in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.operators.rows import conform_to_schema
from fillbook.plans.journaling import RECORD_SCHEMA
from fillbook.plans.trades import DERIVATIVE_COLUMN_MAPPING, INVERSE_TRADE_SCHEMA
from fillbook.runtime import new_scratch_path
from fillbook.sources.replay import polls_in_waves, tables_in_waves
from fillbook.sources.tables import read_table
from fillbook.streaming import polls, tables
from fillbook.streaming.runner import replay


def stream_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest of what each poll loaded into the typed feed tables."""
    stream = polls.SnapshotStream(spark, new_scratch_path(spark, "snapshots"))
    _replay_polls(stream, folder)
    return conform_to_schema(
        stream.manifest.read(),
        """account_id bigint, poll_ts timestamp, feed string,
        responses bigint, requests bigint, replies bigint, records bigint, complete boolean""",
    )


def stream_changed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed of each instrument's latest trade, distinguishing new trades from amended ones."""
    stream = polls.ChangedTradeStream(spark, new_scratch_path(spark, "changed-trades"))
    _replay_polls(stream, folder)
    return conform_to_schema(
        stream.changes.read(),
        f"account_id bigint, state_key string, version bigint, poll_ts timestamp, change string, {RECORD_SCHEMA}",
    )


def stream_new_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate polled fills, keeping the first occurrence of each."""
    stream = polls.NewFillStream(spark, new_scratch_path(spark, "new-fills"))
    _replay_polls(stream, folder)
    return conform_to_schema(
        stream.fills.read(),
        """contract_type string, account_id bigint, fill_id string, poll_ts timestamp, instrument string,
        side string, price double, quantity double, fee double, fill_ts timestamp""",
    )


def stream_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return position change events: entries, resizes, reversals and exits."""
    stream = tables.PositionChangeStream(
        spark, new_scratch_path(spark, "position-changes")
    )
    _replay_tables(stream, folder)
    return conform_to_schema(
        stream.changes.read(),
        """account_id bigint, poll_ts timestamp, contract_type string, symbol string, change string,
        side string, size double, previous_side string, previous_size double""",
    )


def stream_inverse_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return incrementally updated inverse trades, accounting for late and duplicate fills."""
    stream = tables.InverseTradeStream(spark, new_scratch_path(spark, "inverse-trades"))
    _replay_tables(stream, folder)
    return conform_to_schema(
        stream.trades.read(),
        f"{INVERSE_TRADE_SCHEMA}, fills bigint, updated_ts timestamp",
        **DERIVATIVE_COLUMN_MAPPING,
    )


def stream_volume_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return traded volume per coin over a one-hour sliding window, excluding fills that arrived over an hour late."""
    stream = tables.VolumeWindowStream(spark, new_scratch_path(spark, "volume"))
    _replay_tables(stream, folder)
    return conform_to_schema(
        stream.windows.read(),
        "coin string, window_start timestamp, executions bigint, buy_usd double, sell_usd double, liquidations bigint",
    )


def stream_exit_results(spark: SparkSession, folder: str) -> DataFrame:
    """Join each closing fill to the exchange's closed PnL record, with nulls if none arrived within 30 minutes."""
    stream = tables.ExitResultStream(spark, new_scratch_path(spark, "exit-results"))
    _replay_tables(stream, folder)
    return conform_to_schema(
        stream.exits.read(),
        """contract_type string, account_id bigint, fill_id string, symbol string, order_id string,
        fill_ts timestamp, pnl_id bigint, closed_ts timestamp, pnl double""",
    )


def _replay_polls(stream: polls.PollStream, folder: str) -> None:
    replay(
        stream.start, polls_in_waves(read_table(stream.spark, folder, "poll_responses"))
    )


def _replay_tables(stream: tables.TableStream, folder: str) -> None:
    replay(stream.start, tables_in_waves(stream.spark, folder, stream.arrival))
