"""Helpers for running vectorised Python on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillbook.llm.arrays import chunks, run_bounds
from fillbook.runtime import materialize_and_aggregate, session_settings

# Sized so that a slice's arrays fit in the CPU cache. The per-row overhead caps a slice at 16,384 rows.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
# Minimum number of materialized rows that justifies the overhead of a separate task.
_ROWS_PER_TASK = 10_000

Columns = Sequence[np.ndarray | pa.Array | list]


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings, and invalid UTF-8 (which Spark allows) becomes U+FFFD."""
    data, bounds = to_utf8_buffer(texts)
    return [
        data[start:end].decode(errors="replace")
        for start, end in pairwise(bounds.tolist())
    ]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return chunks(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        + _ROW_BYTES,
        SLICE_BYTES,
    )


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields unnamed columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield from (
                _to_record_batch(cols, arrow_schema)
                for cols in func(chain([first], batches))
                if len(cols[0])
            )

    return df.mapInArrow(map_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``map_batches`` after slicing each batch by the byte size of ``text_col``."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch[text_col])
        )

    return map_batches(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition by non-null integer ``keys`` and call ``func`` on batches of complete, sorted groups.

    Unlike ``applyInArrow``, each call processes many small groups. The caller must ensure that no group is large.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return map(func, _rebatch_by_group(batches, keys))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        apply_to_groups,
        schema,
    )


def text_struct(
    func: Callable[[pa.Array], Columns], schema: str, text_col: Column | str
) -> Column:
    """Compute a struct from each text with an Arrow UDF, so other columns are never serialized to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_slices(texts):
                yield _to_record_batch(
                    func(texts[chunk]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return F.arrow_udf(compute, spark_schema).asNondeterministic()(text_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batch size and cleans up shuffle files when each job ends.

    Intended for jobs whose results are persisted or collected.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and coalesce it by row count, so a small result is read by only a few tasks."""
    df, row_count = materialize_and_aggregate(df)
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
        )
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        bounds = run_bounds(*to_numpy_columns(batch, *keys))
        if buffer and buffer[0].select(keys)[:1].equals(batch.select(keys)[:1]):
            buffer.append(batch[: bounds[1]])
            bounds = bounds[1:]
        if len(bounds) == 1:
            continue
        if buffer:
            yield pa.concat_batches(buffer)
        for chunk in chunks(
            np.diff(bounds[:-1]), 1 + SLICE_BYTES * len(batch) // batch.nbytes
        ):
            yield batch[bounds[chunk.start] : bounds[chunk.stop]]
        buffer = [batch[bounds[-2] :]]
    if buffer:
        yield pa.concat_batches(buffer)
