"""Ingestion jobs that validate landed responses and load their records into typed tables."""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fillbook.feeds import records
from fillbook.feeds.responses import (
    JOURNAL_REQUEST_KEY,
    POLL_REQUEST_KEY,
    get_accepted_responses,
    validate_responses,
    select_replies_low_shuffle,
    prune_bodies,
)
from fillbook.markets import INVERSE, LINEAR, SPOT
from fillbook.operators.filters import drop_sparse_duplicates
from fillbook.runtime import cached, materialize, run_concurrently
from fillbook.sinks.quarantine import Quarantine, build_id_range_filter
from fillbook.sinks.tables import AppendTable, Part
from fillbook.sources.landing import read_landed_responses
from fillbook.sources.schemas import JOURNAL_ENVELOPE_SCHEMA, POLL_ENVELOPE_SCHEMA
from fillbook.trading.results import get_polled_pnl_for_open_symbols

_FEED_PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "positions": records.position_records,
    INVERSE.feed: partial(records.derivative_fill_records, market=INVERSE),
    LINEAR.feed: partial(records.derivative_fill_records, market=LINEAR),
    "closed_pnl": records.closed_pnl_records,
    SPOT.feed: records.spot_fill_records,
}
STORED_FEEDS = tuple(_FEED_PARSERS)


class UnreadableAmountError(ValueError):
    """Raised in strict mode when a spot fill's price, size or commission cannot be parsed as a number."""


class FeedTables:
    """One typed table per feed and a shared quarantine, under a common base path."""

    def __init__(
        self, spark: SparkSession, path: str, feeds: Collection[str] = STORED_FEEDS
    ) -> None:
        if unknown_feeds := set(feeds) - set(STORED_FEEDS):
            raise ValueError(
                f"cannot store {sorted(unknown_feeds)}; choose from {STORED_FEEDS}"
            )
        self.tables = {feed: AppendTable(spark, f"{path}/{feed}") for feed in feeds}
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def store(
        self, validated: DataFrame, batch: int | None = None, strict: bool = False
    ) -> None:
        """Write each record in the replies exactly once, to either its feed table or the quarantine.

        ``validated`` is read several times, so it must be materialized or cached. With ``strict``, an unparseable
        spot amount fails the load before anything is written.
        """
        replies = select_replies_low_shuffle(validated, reused=len(self.tables) > 1)
        parsed_by_feed = {feed: _FEED_PARSERS[feed](replies) for feed in self.tables}
        request_typed_feeds = [
            feed for feed in parsed_by_feed if feed in records.FEEDS_TYPED_BY_REQUEST
        ]
        quarantine_candidates = (
            materialize(replies.filter(records.has_unknown_contract_type()))
            if len(request_typed_feeds) > 1
            else replies
        )
        rejected_by_feed = {
            feed: records.get_unknown_contract_records(quarantine_candidates, feed)
            for feed in request_typed_feeds
        }
        if SPOT.feed in parsed_by_feed:
            rejected_by_feed[SPOT.feed] = spot_fills = materialize(
                parsed_by_feed[SPOT.feed]
            )
            parsed_by_feed[SPOT.feed] = spot_fills.filter("reason IS NULL").drop(
                "reason", "record"
            )
            if strict and (
                invalid_fill := spot_fills.filter(
                    "reason = 'unreadable_amount'"
                ).first()
            ):
                raise UnreadableAmountError(
                    f"response {invalid_fill.response_id}, fill {invalid_fill.pos}: {invalid_fill.record}"
                )

        def append_feed(feed: str) -> Part:
            table = self.tables[feed]
            df = parsed_by_feed[feed]
            if batch is not None:
                return table.append(df, batch)
            return table.append_new(
                df, records.RECORD_KEY, build_id_range_filter(table, validated)
            )

        write_tasks = [partial(append_feed, feed) for feed in parsed_by_feed]
        write_tasks.append(
            partial(self.quarantine.add_responses, validated, batch=batch)
        )
        if rejected_by_feed:
            write_tasks.append(
                partial(self.quarantine.add_records, validated, rejected_by_feed, batch)
            )
        run_concurrently(validated.sparkSession, *write_tasks)


def load_feeds(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    feeds: Collection[str] = STORED_FEEDS,
    strict: bool = False,
    landed_since: datetime | None = None,
) -> FeedTables:
    """Load landed polls, including incomplete ones, into typed tables. Reloading the same files is idempotent.

    Known feeds not listed in ``feeds`` are skipped. Unknown feeds are quarantined.
    """
    tables = FeedTables(spark, output_path, feeds)
    responses = read_landed_responses(spark, landing_path, landed_since=landed_since)
    is_skipped_feed = responses.feed.isin(
        [feed for feed in records.FEED_RECORD_PATHS if feed not in feeds]
    )
    with cached(
        validate_responses(responses.filter(~is_skipped_feed | responses.feed.isNull()))
    ) as validated:
        tables.store(validated, strict=strict)
    return tables


def load_closed_pnl_for_open_symbols(
    spark: SparkSession, landing_path: str, output_path: str
) -> AppendTable:
    """Load each poll's closed PnL records for the symbols it reports as open into a single table."""
    table = AppendTable(spark, f"{output_path}/closed_pnl_open_symbols")
    with cached(
        prune_bodies(
            validate_responses(read_landed_responses(spark, landing_path)),
            ["positions", "closed_pnl"],
        )
    ) as validated:
        run_concurrently(
            spark,
            lambda: table.append_new(
                get_polled_pnl_for_open_symbols(validated), records.RECORD_KEY
            ),
            lambda: Quarantine(spark, f"{output_path}/quarantine").add_responses(
                validated
            ),
        )
    return table


def screen_responses(
    spark: SparkSession, landing_path: str, output_path: str, of_journals: bool = False
) -> Quarantine:
    """Validate landed venue or journal database responses and split them into ``accepted`` and ``quarantine``."""
    envelope_schema, request_key = (
        (JOURNAL_ENVELOPE_SCHEMA, JOURNAL_REQUEST_KEY)
        if of_journals
        else (POLL_ENVELOPE_SCHEMA, POLL_REQUEST_KEY)
    )
    quarantine = Quarantine(spark, f"{output_path}/quarantine")
    with cached(
        validate_responses(read_landed_responses(spark, landing_path, envelope_schema))
    ) as validated:
        accepted = drop_sparse_duplicates(
            get_accepted_responses(validated, request_key), ["response_id"], ["poll_ts"]
        )
        run_concurrently(
            spark,
            lambda: AppendTable(spark, f"{output_path}/accepted").append_new(
                accepted, ["response_id"]
            ),
            lambda: quarantine.add_responses(validated, request_key),
        )
    return quarantine
