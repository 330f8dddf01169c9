"""Streaming deduplication that tolerates heavily skewed keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key in a stream. Keys stay in state until a watermark on a key column evicts them.

    On a stream, Spark sends all rows for a key to one task without partial aggregation, so each Arrow
    batch is deduplicated before the shuffle.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(key_columns).append_column(
                    "_row", pa.array(np.arange(len(batch)))
                )
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)
