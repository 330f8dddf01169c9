"""Jobs that read, export, patch and close journal database pages, and recover state from them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fillbook.feeds.responses import (
    JOURNAL_REQUEST_KEY,
    validate_responses,
    find_incomplete_polls,
)
from fillbook.journal.exits import PAGE_UPDATES_SCHEMA, build_exit_updates
from fillbook.journal.pages import (
    PAGE_KEY,
    current_pages,
    get_latest_reads,
    extract_pages,
    filter_replies_by_reads,
)
from fillbook.journal.patches import apply_patches
from fillbook.journal.recovery import recover_state
from fillbook.journal.structure import build_wide_table
from fillbook.runtime import cached, materialize, run_concurrently
from fillbook.sinks.tables import AppendTable, VersionedTable
from fillbook.sources.landing import read_landed_responses
from fillbook.sources.schemas import JOURNAL_ENVELOPE_SCHEMA
from fillbook.sources.tables import FillTables
from fillbook.trading.fills import ExecutionSource


class JournalReadTables(NamedTuple):
    """The wide ``pages`` table and the ``failed_reads`` that were skipped."""

    pages: VersionedTable
    failed_reads: VersionedTable


class PatchedJournals(NamedTuple):
    """The versioned ``pages``, the ``definition`` of each version, and the ``rejected`` patches."""

    pages: VersionedTable
    definition: VersionedTable
    rejected: VersionedTable


def read_back_journals(
    spark: SparkSession, landing_path: str, output_path: str
) -> JournalReadTables:
    """Publish all current journals as one table, with a row per page and a column per property."""
    tables = JournalReadTables(
        VersionedTable(spark, f"{output_path}/pages"),
        VersionedTable(spark, f"{output_path}/failed_reads"),
    )
    with cached(
        validate_responses(
            read_landed_responses(spark, landing_path, JOURNAL_ENVELOPE_SCHEMA)
        )
    ) as validated:
        run_concurrently(
            spark,
            lambda: tables.pages.publish(build_wide_table(current_pages(validated))),
            lambda: tables.failed_reads.publish(
                find_incomplete_polls(validated, JOURNAL_REQUEST_KEY)
            ),
        )
    return tables


def export_journals(journal_responses: DataFrame, output_path: str) -> VersionedTable:
    """Export the replies from each account's latest complete read as JSON Lines, replacing the previous export."""
    export_table = VersionedTable(
        journal_responses.sparkSession,
        output_path,
        JOURNAL_ENVELOPE_SCHEMA,
        file_format="json",
    )
    validated = validate_responses(journal_responses)
    export_table.publish(
        filter_replies_by_reads(validated, get_latest_reads(validated))
    )
    return export_table


def patch_journals(
    journal_responses: DataFrame, patches: DataFrame, output_path: str
) -> PatchedJournals:
    """Publish a snapshot of the current journals, then a new version with the patches applied."""
    spark = journal_responses.sparkSession
    tables = PatchedJournals(
        *(
            VersionedTable(spark, f"{output_path}/{name}")
            for name in PatchedJournals._fields
        )
    )
    validated = validate_responses(journal_responses)
    latest_reads = materialize(get_latest_reads(validated))
    tables.pages.publish(
        extract_pages(filter_replies_by_reads(validated, latest_reads))
    )

    result = apply_patches(tables.pages.read(), latest_reads, patches)
    run_concurrently(
        spark,
        lambda: tables.pages.publish(result.pages),
        lambda: tables.definition.publish(result.definition),
        lambda: tables.rejected.publish(result.rejected),
    )
    return tables


def close_pages(
    journal_responses: DataFrame, fills: ExecutionSource, output_path: str
) -> AppendTable:
    """Append update requests to the ``outbox`` for pages whose position was exited, at most once per page."""
    spark = journal_responses.sparkSession
    validated = validate_responses(journal_responses)
    outbox = AppendTable(
        spark, f"{output_path}/outbox", PAGE_UPDATES_SCHEMA, file_format="json"
    )
    run_concurrently(
        spark,
        lambda: outbox.append_new(
            build_exit_updates(current_pages(validated), fills), PAGE_KEY
        ),
        lambda: _publish_failed_reads(validated, output_path),
    )
    return outbox


def rebuild_state(
    journal_responses: DataFrame,
    fills: FillTables,
    stored_state: DataFrame,
    output_path: str,
) -> VersionedTable:
    """Reconcile state with the journals and publish it to ``last_logged`` as the journal job's initial state."""
    spark = journal_responses.sparkSession
    validated = validate_responses(journal_responses)
    state_table = VersionedTable(spark, f"{output_path}/last_logged")
    run_concurrently(
        spark,
        lambda: state_table.publish(recover_state(validated, fills, stored_state)),
        lambda: _publish_failed_reads(validated, output_path),
    )
    return state_table


def _publish_failed_reads(validated: DataFrame, output_path: str) -> None:
    VersionedTable(validated.sparkSession, f"{output_path}/failed_reads").publish(
        find_incomplete_polls(validated, JOURNAL_REQUEST_KEY)
    )
