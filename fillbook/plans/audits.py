"""Data quality audits of the feeds and journals against actual trading activity."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.feeds import health
from fillbook.feeds.responses import select_replies
from fillbook.journal import coverage
from fillbook.journal.review import audit_entries
from fillbook.operators.rows import conform_to_schema
from fillbook.plans.inputs import read_checked_polls, read_current_pages
from fillbook.sources.tables import read_fills
from fillbook.trading.history import get_fill_revisions

_TRADE_SCHEMA = "account_id bigint, contract_type string, instrument string, trade_ref string, side string"


def missed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Find polled opening trades that were not journaled because a newer trade followed or the position closed."""
    return conform_to_schema(
        coverage.find_missed_trades(read_checked_polls(spark, folder)),
        f"{_TRADE_SCHEMA}, price double, quantity double, trade_ts timestamp, poll_ts timestamp, reason string",
    )


def stale_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find polls whose candidate trade is older than an earlier poll's, which causes duplicate journal entries."""
    return conform_to_schema(
        coverage.find_stale_candidates(read_checked_polls(spark, folder)),
        f"{_TRADE_SCHEMA}, poll_ts timestamp, rank_ts timestamp, newest_ts timestamp, behind_seconds double",
    )


def journal_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long new trades took to be ready for the journal, per contract type and day."""
    return coverage.compute_detection_latencies(read_checked_polls(spark, folder))


def journal_entry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each journal page against the fill history as confirmed, mismatched on price, or unmatched."""
    return audit_entries(read_current_pages(spark, folder), read_fills(spark, folder))


def fill_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each revised version of a polled fill, with the fields that changed."""
    return conform_to_schema(
        get_fill_revisions(select_replies(read_checked_polls(spark, folder))),
        """contract_type string, account_id bigint, fill_id string, revision bigint, first_seen timestamp,
        last_seen timestamp, changed_fields array<string>, fee double, previous_fee double""",
        previous_fee="previous.fee",
    )


def feed_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-attempt request failures and those recovered by a retry, per feed and hour."""
    return health.compute_feed_reliability(read_checked_polls(spark, folder))
