"""Landing zone responses: JSON Lines files written by the pollers, with one envelope per line."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.functions.json_text import UNLIMITED_LENGTH_OPTIONS
from fillbook.sources.schemas import POLL_ENVELOPE_SCHEMA

# Spark writes millisecond precision by default, but polls are identified by microsecond timestamps.
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_READ_OPTIONS = {
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_line",
    **UNLIMITED_LENGTH_OPTIONS,
}
# Gzip files are not splittable, so cap the records per file. Each poll repeats the previous poll's fills, and
# gzip's fastest compression levels miss many of these long matches.
_COMPRESSED_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FIVE",
    "maxRecordsPerFile": "4000",
}


def read_landed_responses(
    spark: SparkSession,
    path: str,
    envelope_schema: str = POLL_ENVELOPE_SCHEMA,
    landed_since: datetime | None = None,
) -> DataFrame:
    """Read responses from a directory, file or glob, skipping files last modified at or before ``landed_since``."""
    reader = spark.read.schema(f"{envelope_schema}, _line string").options(
        **_READ_OPTIONS
    )
    if landed_since is not None:
        reader = reader.option(
            "modifiedAfter",
            f"{landed_since.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%S}",
        )
    return _preserve_corrupt_records(reader.json(path))


def stream_landed_responses(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream poll responses, oldest file first. A poll must not span files, so that it arrives in one micro-batch."""
    reader = spark.readStream.schema(f"{POLL_ENVELOPE_SCHEMA}, _line string").options(
        **_READ_OPTIONS
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _preserve_corrupt_records(reader.json(path))


def write_to_landing(responses: DataFrame, path: str, compressed: bool = False) -> None:
    """Append responses to a landing directory. ``compressed`` writes gzip files, which readers handle transparently."""
    responses.write.mode("append").options(
        **JSON_WRITE_OPTIONS, **(_COMPRESSED_WRITE_OPTIONS if compressed else {})
    ).json(path)


def _preserve_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Convert each corrupt line to a response with a null ID and the raw line as its body, so it can be quarantined."""
    return raw_df.withColumns(
        {
            "response_id": F.expr("if(_line IS NULL, response_id, NULL)"),
            "body": F.coalesce("_line", "body"),
        }
    ).drop("_line")
