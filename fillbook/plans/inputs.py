"""Input readers shared by the named queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fillbook.feeds.responses import validate_responses
from fillbook.jobs.history import read_ledger
from fillbook.journal.pages import current_pages
from fillbook.markets import MARKETS, Market
from fillbook.operators.rows import ensure_parallelism
from fillbook.sources.tables import read_fills, read_table
from fillbook.trading.fills import ExecutionSource

LEDGER_PATH_CONF = "spark.fillbook.ledger"


def read_executions(
    spark: SparkSession, folder: str, markets: Collection[Market] = MARKETS
) -> ExecutionSource:
    """Read the ledger if ``LEDGER_PATH_CONF`` is set on the session; otherwise read the stored fills."""
    ledger_path = spark.conf.get(LEDGER_PATH_CONF, None)
    return (
        read_fills(spark, folder, markets)
        if ledger_path is None
        else read_ledger(spark, ledger_path, markets)
    )


def read_checked_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the stored venue responses, adding a ``fault`` column."""
    return validate_responses(
        ensure_parallelism(read_table(spark, folder, "poll_responses"))
    )


def read_checked_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the stored journal database responses, adding a ``fault`` column."""
    return validate_responses(read_table(spark, folder, "journal_responses"))


def read_current_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages of each account's current journal."""
    return current_pages(read_checked_journals(spark, folder))
