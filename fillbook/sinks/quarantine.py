"""Quarantine tables that retain invalid input, so that it neither fails a job nor gets lost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.feeds.records import RECORD_METADATA_COLUMNS, RECORD_KEY
from fillbook.feeds.responses import POLL_REQUEST_KEY, get_quarantined_responses
from fillbook.operators.rows import union_all
from fillbook.sinks.tables import AppendTable, Part


class Quarantine:
    """Two tables under one directory: invalid ``responses``, and invalid ``records`` from otherwise valid responses.

    Writes are idempotent. Streaming jobs pass a batch ID, and each batch is written once. Without
    a batch ID, rows already in the table are skipped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.responses = AppendTable(spark, f"{path}/responses")
        self.records = AppendTable(spark, f"{path}/records")

    def add_responses(
        self,
        checked_responses: DataFrame,
        request_key: Sequence[str] = POLL_REQUEST_KEY,
        batch: int | None = None,
    ) -> Part:
        """Quarantine responses that failed validation. Corrupt lines have no ID, so ``digest`` identifies them."""
        invalid_responses = get_quarantined_responses(
            checked_responses, request_key
        ).withColumn("digest", F.sha2("body", 256))
        if batch is None:
            return self.responses.append_new(
                invalid_responses,
                ["response_id", "digest"],
                build_id_range_filter(self.responses, checked_responses),
            )
        return self.responses.append(invalid_responses, batch)

    def add_records(
        self,
        checked_responses: DataFrame,
        records_by_feed: Mapping[str, DataFrame],
        batch: int | None = None,
    ) -> Part:
        """Quarantine each feed's raw records from the checked responses if they have a rejection ``reason``."""
        invalid_records = union_all(
            records.filter("reason IS NOT NULL").select(
                *RECORD_METADATA_COLUMNS, F.lit(feed).alias("feed"), "reason", "record"
            )
            for feed, records in records_by_feed.items()
        )
        if batch is None:
            return self.records.append_new(
                invalid_records,
                RECORD_KEY,
                build_id_range_filter(self.records, checked_responses),
            )
        return self.records.append(invalid_records, batch)


def build_id_range_filter(table: AppendTable, responses: DataFrame) -> Column | None:
    """Build a predicate for table rows that may come from ``responses``, so Parquet can skip files from other loads."""
    if not any(table.parts()):
        return None
    min_id, max_id = responses.agg(F.min("response_id"), F.max("response_id")).first()
    return F.col("response_id").between(min_id, max_id) | F.isnull("response_id")
