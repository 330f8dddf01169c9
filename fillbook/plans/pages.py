"""Queries over the contents of each account's journal database."""

from pyspark.sql import DataFrame, SparkSession

from fillbook.jobs.databases import (
    close_pages,
    export_journals,
    patch_journals,
    read_back_journals,
)
from fillbook.journal import pages, review, structure
from fillbook.markets import DERIVATIVES
from fillbook.operators.rows import conform_to_schema
from fillbook.plans.inputs import (
    read_checked_journals,
    read_current_pages,
    read_executions,
)
from fillbook.plans.journaling import ENTRY_SCHEMA
from fillbook.runtime import new_scratch_path
from fillbook.sources.replay import landed
from fillbook.sources.tables import read_table


def journal_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current journal pages as a wide table with one column per entry property."""
    with landed(read_table(spark, folder, "journal_responses")) as landing:
        pages_table = read_back_journals(
            spark, landing, new_scratch_path(spark, "journals")
        ).pages
    return conform_to_schema(
        pages_table.read(),
        f"account_id bigint, page_id string, created_ts timestamp, {ENTRY_SCHEMA}",
    )


def export_journal_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export each account's latest raw journal and list the exported responses with their checksums."""
    export = export_journals(
        read_table(spark, folder, "journal_responses"),
        new_scratch_path(spark, "export"),
    )
    return pages.summarize_replies(export.read())


def evolve_journal_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Apply add, rename and drop patches to each journal's schema and return its properties with their lineage."""
    responses = read_table(spark, folder, "journal_responses")
    patches = read_table(spark, folder, "journal_patches")
    definition = patch_journals(
        responses, patches, new_scratch_path(spark, "journals")
    ).definition.read()
    return conform_to_schema(
        definition,
        "account_id bigint, name string, source_name string, added_type string, pages bigint",
    )


def close_journal_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build update requests that set the exit price and date on open derivative pages whose positions have closed."""
    responses = read_table(spark, folder, "journal_responses")
    fills = read_executions(spark, folder, DERIVATIVES)
    return close_pages(responses, fills, new_scratch_path(spark, "updates")).read()


def decode_journal_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the current pages into one typed row per property."""
    return pages.explode_decoded_properties(read_current_pages(spark, folder))


def journal_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each journal's property names and types from all of its pages."""
    return structure.infer_journal_schemas(read_current_pages(spark, folder))


def unsupported_property_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find property types in use that cannot be decoded."""
    return structure.find_unsupported_types(read_current_pages(spark, folder))


def journal_page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pages added, edited or removed between consecutive journal snapshots."""
    return conform_to_schema(
        review.detect_page_changes(read_checked_journals(spark, folder)),
        """account_id bigint, poll_ts timestamp, page_id string, previous_ts timestamp,
        change string, changed_properties array<string>""",
    )


def journal_duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate pages for the same trade, each paired with the page to keep."""
    return review.find_duplicate_entries(read_current_pages(spark, folder))


def journal_tag_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the performance of journaled trades per trader and tag."""
    return review.compute_tag_performance(read_current_pages(spark, folder))
