"""Streaming jobs over landed polls.

Selecting replies and latest trades requires ranking, which Spark does not support on streams. Each
micro-batch of whole polls therefore goes through the batch operators, with state persisted in tables.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.feeds.health import build_poll_manifest
from fillbook.feeds.records import extract_fills
from fillbook.feeds.responses import (
    POLL_KEY,
    get_poll_arrival_times,
    validate_responses,
    select_replies_low_shuffle,
)
from fillbook.jobs.intake import STORED_FEEDS, FeedTables
from fillbook.jobs.journaling import Journaler
from fillbook.markets import MARKETS
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.rows import union_all
from fillbook.runtime import cached, materialize, run_concurrently
from fillbook.sinks.tables import (
    ACCOUNT_CLUSTERING_OPTIONS,
    AppendTable,
    KeyedTable,
    VersionedTable,
    build_account_filter,
)
from fillbook.sources.landing import stream_landed_responses
from fillbook.sources.schemas import TABLE_SCHEMAS
from fillbook.streaming.copies import deduplicate_stream
from fillbook.streaming.runner import POLL_INTERVAL, start
from fillbook.trading.candidates import build_candidates
from fillbook.trading.changes import STATE_COLUMNS, STATE_KEY, detect_versioned_changes
from fillbook.trading.fills import FILL_KEY
from fillbook.trading.history import get_first_seen_fills


class PollStream:
    """Base class for streams over a landing folder. Subclasses implement ``take`` to process a batch of whole polls."""

    def __init__(self, spark: SparkSession, checkpoint_path: str) -> None:
        self.spark = spark
        self._checkpoint = checkpoint_path

    def start(
        self,
        landing_path: str,
        every: timedelta | None = POLL_INTERVAL,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. If ``every`` is None, it stops after processing all available data."""
        responses_df = stream_landed_responses(
            self.spark, landing_path, max_files_per_batch
        )
        return start(self.rows(responses_df), self.take, self._checkpoint, every)

    def rows(self, responses_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, if any."""
        return responses_df

    def take(self, batch_df: DataFrame, batch: int) -> None:
        """Process and write one micro-batch. Implementations must be idempotent."""
        raise NotImplementedError


class JournalStream(PollStream):
    """Runs the journal job as a streaming query."""

    def __init__(self, journaler: Journaler) -> None:
        super().__init__(journaler.spark, journaler.checkpoint)
        self.journaler = journaler

    def take(self, batch_df: DataFrame, batch: int) -> None:
        self.journaler.take(batch_df, batch)


class SnapshotStream(PollStream):
    """Writes each feed's records to a typed table and summarizes every poll in ``manifest``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, f"{output}/checkpoint")
        self.feeds = FeedTables(spark, output)
        self.manifest = AppendTable(spark, f"{output}/manifest")

    def take(self, batch_df: DataFrame, batch: int) -> None:
        """Write the feed tables, then the manifest, so that it counts the rows actually written."""
        with cached(validate_responses(batch_df)) as validated_df:
            self.feeds.store(validated_df, batch)
            written_dfs = [
                table.read_batch(batch).select(*POLL_KEY, F.lit(feed).alias("feed"))
                for feed, table in self.feeds.tables.items()
            ]
            quarantined_df = self.feeds.quarantine.records.read_batch(batch).select(
                *POLL_KEY, "feed"
            )
            self.manifest.append(
                build_poll_manifest(
                    validated_df,
                    union_all([*written_dfs, quarantined_df]),
                    STORED_FEEDS,
                ),
                batch,
            )


class ChangedTradeStream(PollStream):
    """Appends every change in an instrument's latest trade to ``changes``, versioned per instrument."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, f"{output}/checkpoint")
        self.changes = AppendTable(spark, f"{output}/changes")
        schema = f"{TABLE_SCHEMAS['last_logged']}, version bigint"
        self._newest = KeyedTable(
            spark, f"{output}/state", STATE_KEY, schema, **ACCOUNT_CLUSTERING_OPTIONS
        )

    def take(self, batch_df: DataFrame, batch: int) -> None:
        with cached(validate_responses(batch_df)) as validated_df:
            # Skip the account filter on the first batch, since there is no state yet.
            state_df = (
                self._newest.read(batch, build_account_filter(validated_df))
                if batch > 0
                else self._newest.read(batch)
            )
            decisions_df = materialize(
                detect_versioned_changes(
                    build_candidates(validated_df, stored=True), state_df
                )
            )
        changes_df = decisions_df.filter("changed").select(
            *STATE_KEY, "version", "poll_ts", "change", "record.*"
        )
        run_concurrently(
            self.spark,
            lambda: self.changes.append(changes_df, batch),
            lambda: self._newest.upsert(
                decisions_df.filter("is_newest").select(*STATE_COLUMNS, "version"),
                batch,
            ),
        )


class NewFillStream(PollStream):
    """Appends each fill to ``fills`` once, with the values from the first reply that contained it.

    A poll may return a fill of any age, so the state store retains every fill key and emits its first
    occurrence. It cannot distinguish replies from the attempts they supersede, so a fill seen only in
    a superseded attempt stays in a small table of pending keys until a reply contains it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, f"{output}/checkpoint")
        self.fills = AppendTable(spark, f"{output}/fills")
        self._waiting = VersionedTable(spark, f"{output}/state/waiting")

    def rows(self, responses_df: DataFrame) -> DataFrame:
        """Union the validated responses with one row per newly seen fill key, flagged as ``sighted``."""
        validated_df = validate_responses(responses_df)
        fill_keys_df = (
            extract_fills(validated_df.filter("fault IS NULL"), MARKETS)
            .select(*FILL_KEY)
            .filter("fill_id IS NOT NULL")
        )
        return union_all(
            [
                validated_df,
                deduplicate_stream(fill_keys_df, FILL_KEY).withColumn(
                    "sighted", F.lit(True)
                ),
            ]
        )

    def take(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df) as cached_df:
            validated_df = cached_df.filter("sighted IS NULL").drop(
                "fill_id", "sighted"
            )
            first_seen_df = get_first_seen_fills(
                join_skewed(
                    select_replies_low_shuffle(validated_df),
                    materialize_lookup(get_poll_arrival_times(validated_df)),
                    POLL_KEY,
                )
            )
            fill_keys_df = cached_df.filter("sighted").select(*FILL_KEY)
            if batch > 0:
                fill_keys_df = fill_keys_df.unionByName(self._waiting.read(batch - 1))
            new_fills_df = materialize(
                fill_keys_df.join(first_seen_df, FILL_KEY, "left")
            )
        run_concurrently(
            self.spark,
            lambda: self.fills.append(
                new_fills_df.filter("poll_ts IS NOT NULL"), batch
            ),
            lambda: self._waiting.publish(
                new_fills_df.filter("poll_ts IS NULL").select(*FILL_KEY), batch
            ),
        )
