"""Helpers for running streaming queries that write micro-batches to tables."""

from collections.abc import Callable, Generator
from contextlib import closing
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fillbook.runtime import session_settings
from fillbook.sinks.tables import listing_once

# How often the venues are polled, and therefore how often a stream has new data to process.
POLL_INTERVAL = timedelta(minutes=5)

_ADAPTIVE = "spark.sql.adaptive.enabled"
_STATE_STORE = "spark.sql.streaming.stateStore"
# Streaming defaults, applied unless the session sets its own values. State is kept on disk rather than
# on the heap because it grows with the number of fills. No output depends on no-data micro-batches.
_STREAM_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    every: timedelta | None = POLL_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch.

    ``every`` is the trigger interval. If it is None, the query stops after processing all available files.
    On restart, Spark retries an unfinished batch with the same batch ID, so ``write_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    aqe_settings = {_ADAPTIVE: spark.conf.get(_ADAPTIVE)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE in a stateful stream's session, but the batch's joins need it to handle skewed keys.
        with session_settings(batch_df.sparkSession, aqe_settings), listing_once():
            write_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    defaults = {
        name: value
        for name, value in _STREAM_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, defaults):
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_path)


def replay(
    start_stream: Callable[[str, None], StreamingQuery],
    waves: Generator[str, None, None],
) -> None:
    """After each wave of landed files, resume the stream from its checkpoint and process all available data."""
    with closing(waves):
        for landing_path in waves:
            start_stream(landing_path, None).awaitTermination()
