"""Validate, deduplicate and quarantine landed responses.

A request may have several responses due to duplicates, retries or errors. A response is *valid* if it has
a complete envelope, status 200 and a well-formed JSON object as its body. A request's *reply* is its valid
response with the highest id. A poll or journal read is *complete* if all its requests have replies.
"""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.feeds.records import FEED_RECORD_PATHS, has_unknown_contract_type
from fillbook.functions.json_text import is_json_object
from fillbook.operators.filters import (
    KeyBloomFilter,
    is_small_input,
    drop_sparse_duplicates,
    sparse_left_join,
)
from fillbook.operators.joins import join_skewed
from fillbook.operators.rows import first_per_key, with_columns_evaluated_once

POLL_KEY = ["account_id", "poll_ts"]
POLL_REQUEST_KEY = [*POLL_KEY, "feed", "contract_type", "symbol", "page"]
JOURNAL_REQUEST_KEY = [*POLL_KEY, "page"]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the validation failure reason, or null for valid responses."""
    return with_columns_evaluated_once(responses, fault=_failure_reason())


@cache
def _failure_reason() -> Column:
    return (
        F.when(
            F.expr("response_id IS NULL OR account_id IS NULL OR poll_ts IS NULL"),
            "bad_envelope",
        )
        .when(F.expr("NOT status <=> 200"), "bad_status")
        .when(F.expr("body IS NULL OR body = ''"), "no_body")
        .when(~is_json_object("body"), "bad_json")
    )


def select_replies(
    validated: DataFrame, request_key: Sequence[str] = POLL_REQUEST_KEY
) -> DataFrame:
    """Return the valid response with the highest id for each request that has one."""
    return first_per_key(
        validated.filter("fault IS NULL").drop("fault"),
        request_key,
        [F.desc("response_id")],
    )


def select_replies_low_shuffle(
    validated: DataFrame, feed: str | None = None, reused: bool = False
) -> DataFrame:
    """Select replies like :func:`select_replies` from stored or cached polls, optionally for a single ``feed``.

    Bodies are shuffled only for requests with several valid responses, and only once if the result is ``reused``.
    """
    predicate = (
        F.isnull("fault")
        if feed is None
        else F.isnull("fault") & (F.col("feed") == feed)
    )
    return drop_sparse_duplicates(
        validated, POLL_REQUEST_KEY, [F.desc("response_id")], predicate, reused
    ).drop("fault")


def summarize_requests(
    validated: DataFrame, request_key: Sequence[str] = POLL_REQUEST_KEY
) -> DataFrame:
    """Return one row per request, with ``answered`` true if it has a valid response."""
    return validated.groupBy(*request_key).agg(
        F.expr("bool_or(fault IS NULL) AS answered")
    )


def find_incomplete_polls(
    validated: DataFrame, request_key: Sequence[str] = POLL_REQUEST_KEY
) -> DataFrame:
    """Find polls or journal reads that are missing a reply, and count their ``failed_requests``."""
    return (
        summarize_requests(validated, request_key)
        .filter("NOT answered")
        .groupBy(*POLL_KEY)
        .agg(F.count("*").alias("failed_requests"))
    )


def get_complete_polls(validated: DataFrame) -> DataFrame:
    """Return the account, poll time and ``arrival`` (latest ``landed_ts``) of each complete poll."""
    return (
        validated.groupBy(*POLL_REQUEST_KEY)
        .agg(
            F.expr("bool_or(fault IS NULL) AS answered"),
            F.expr("max(landed_ts) AS arrival"),
        )
        .groupBy(*POLL_KEY)
        .agg(
            F.expr("bool_and(answered) AS complete"), F.expr("max(arrival) AS arrival")
        )
        .filter("complete")
        .drop("complete")
    )


def get_poll_arrival_times(responses: DataFrame) -> DataFrame:
    """Return the ``arrival`` time of every poll, including incomplete ones."""
    return responses.groupBy(*POLL_KEY).agg(F.expr("max(landed_ts) AS arrival"))


def with_arrival_period(
    responses: DataFrame, column_name: str, period: Column
) -> DataFrame:
    """Add the period in which each response's poll finished landing. ``period`` maps ``landed_ts`` to a period.

    This equals the response's own period unless the poll spans several, so only those polls are joined.
    """
    spans_periods = (F.min(period) < F.max(period)) | F.bool_or(period.isNull())
    polls = responses.groupBy(*POLL_KEY).agg(
        F.max(period).alias(column_name), spans_periods.alias("_across")
    )
    joined = sparse_left_join(
        responses, polls.filter("_across").drop("_across"), POLL_KEY
    )
    return joined.withColumn(column_name, F.coalesce(column_name, period))


def quarantine_reason(request_key: Sequence[str] = POLL_REQUEST_KEY) -> Column:
    """Return a validated response's quarantine reason (its fault, or an unknown feed or contract type), or null."""
    if "feed" not in request_key:
        return F.col("fault")
    unknown_feed_reason = F.when(
        ~F.col("feed").isin(*FEED_RECORD_PATHS), "unknown_feed"
    )
    return F.coalesce(
        "fault",
        unknown_feed_reason.when(has_unknown_contract_type(), "unknown_contract_type"),
    )


def prune_bodies(validated: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Null out bodies except for the given feeds and quarantined responses, so jobs do not cache unused bodies."""
    needs_body = F.col("feed").isin(*feeds) | quarantine_reason().isNotNull()
    return validated.withColumn("body", F.when(needs_body, F.col("body")))


def get_quarantined_responses(
    validated: DataFrame, request_key: Sequence[str] = POLL_REQUEST_KEY
) -> DataFrame:
    """Return the distinct quarantined responses with their original body and a ``reason``.

    ``recovered`` is true if the response failed but another attempt at the same request succeeded. On large inputs,
    a Bloom filter keeps nearly all unrelated requests out of the shuffle. ``validated`` is read several times, so
    it must be stored or cached.
    """
    quarantined = validated.withColumn("reason", quarantine_reason(request_key)).filter(
        "reason IS NOT NULL"
    )
    attempts = (
        validated
        if is_small_input(validated)
        else KeyBloomFilter(quarantined.select(*request_key)).passing(validated)
    )
    return (
        join_skewed(
            quarantined.distinct(),
            summarize_requests(attempts, request_key),
            request_key,
        )
        .withColumn("recovered", F.expr("fault IS NOT NULL AND answered"))
        .drop("fault", "answered")
    )


def get_accepted_responses(
    validated: DataFrame, request_key: Sequence[str] = POLL_REQUEST_KEY
) -> DataFrame:
    """Return the responses that are not quarantined, in their original form."""
    return validated.filter(quarantine_reason(request_key).isNull()).drop("fault")
