"""Lossless compaction of small landed poll files into a daily archive."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.functions.times import utc_date
from fillbook.functions.values import sum_or_zero
from fillbook.operators.rows import empty_df
from fillbook.runtime import matching_paths, temporary_folder
from fillbook.sinks.tables import VersionedTable
from fillbook.sources.landing import read_landed_responses
from fillbook.sources.schemas import POLL_ENVELOPE_SCHEMA

# Partition for malformed lines that have no timestamp.
UNDATED_PARTITION = "undated"
# Compresses response bodies much better than the default Parquet codec.
_CODEC = "zstd"


class PollArchive:
    """Archive of distinct raw responses, partitioned by UTC poll date. Each partition is a separate table.

    Only partitions that receive new rows are rewritten, compacted into well-sized files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def day(self, poll_date: date | str) -> VersionedTable:
        """Return the table for one date partition."""
        return VersionedTable(
            self.spark,
            f"{self.path}/poll_date={poll_date}",
            POLL_ENVELOPE_SCHEMA,
            compression=_CODEC,
        )

    def add(self, responses: DataFrame) -> None:
        """Add responses that are not yet archived. The input is read once and staged by date."""
        dated_responses = responses.withColumn(
            "poll_date",
            F.coalesce(utc_date("poll_ts").cast("string"), F.lit(UNDATED_PARTITION)),
        )
        with temporary_folder(self.spark, "archive") as staging_path:
            dated_responses.write.partitionBy("poll_date").parquet(
                staging_path, compression=_CODEC
            )
            for poll_date, partition_path in self._days_in(staging_path).items():
                self._add_to_day(
                    self.day(poll_date),
                    self.spark.read.schema(POLL_ENVELOPE_SCHEMA).parquet(
                        partition_path
                    ),
                )

    def read(self) -> DataFrame:
        """Read all archived responses."""
        latest_parts = [
            next(self.day(poll_date).parts(), None)
            for poll_date in self._days_in(self.path)
        ]
        paths = [part.path for part in latest_parts if part]
        return (
            self.spark.read.schema(POLL_ENVELOPE_SCHEMA).parquet(*paths)
            if paths
            else empty_df(self.spark, POLL_ENVELOPE_SCHEMA)
        )

    def manifest(self) -> DataFrame:
        """Scan the archive to compute counts, body sizes and a body checksum per date, account and feed."""
        checksum = F.conv(F.substring(F.sha2("body", 256), 1, 8), 16, 10).cast("bigint")
        return (
            self.read()
            .groupBy(utc_date("poll_ts").alias("poll_date"), "account_id", "feed")
            .agg(
                F.count("*").alias("responses"),
                F.count_distinct("poll_ts").alias("polls"),
                F.max("landed_ts").alias("last_landed_ts"),
                sum_or_zero(F.octet_length("body")).alias("body_bytes"),
                sum_or_zero(checksum).alias("checksum"),
            )
        )

    def _days_in(self, base_path: str) -> dict[str, str]:
        return {
            path.rpartition("=")[2]: path
            for path in matching_paths(self.spark, f"{base_path}/poll_date=*")
        }

    def _add_to_day(self, table: VersionedTable, responses: DataFrame) -> None:
        if any(table.parts()):
            existing = table.read()
            # Rows with the same ID are duplicates. Malformed lines have no ID, so they are keyed by body.
            dedup_key = ["response_id", "if(response_id IS NULL, body, NULL)"]
            if (
                responses.selectExpr(*dedup_key)
                .subtract(existing.selectExpr(*dedup_key))
                .isEmpty()
            ):
                return
            responses = responses.unionByName(existing)
        table.publish(responses.distinct())


def archive_polls(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    landed_since: datetime | None = None,
) -> PollArchive:
    """Archive landed responses, including failed ones. The source files are left in place."""
    archive = PollArchive(spark, output_path)
    archive.add(read_landed_responses(spark, landing_path, landed_since=landed_since))
    return archive
