"""Pack tokenized documents into fixed-capacity training sequences."""

from array import array
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType

from fillbook.llm.arrays import counts_to_bounds, parent_indices, concat_ranges
from fillbook.llm.batches import (
    Columns,
    unique_column_name,
    low_footprint_conf,
    map_texts,
    to_utf8_buffer,
)
from fillbook.llm.bin_slack import pack_and_split
from fillbook.llm.pretokens import BoundedCache, PreTokenizer
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.runtime import materialize, materialize_and_aggregate

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PART_FIELDS = ("skipped", "length", "sequence_id", "offset")
_PART_TYPE = f"STRUCT<{', '.join(f'{name}: BIGINT' for name in _PART_FIELDS)}>"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``eos_id``, and split only the documents that exceed ``capacity``.

    Returns one row per chunk: doc_id, ``start`` (its token offset in the document), ``length``, ``ids``
    serialized as ``ID_TYPE``, and ``doc_tokens``. Null or empty text yields only the EOS token. Rows with null
    or duplicate ids are treated as separate documents. Other columns are ignored, and empty input yields empty
    output. Invalid UTF-8 bytes are tokenized as U+FFFD.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = PreTokenizer(tokenizer_json)
        encoding_cache = BoundedCache(
            lambda pre_token: array("I", tokenizer.pieces(pre_token)).tobytes()
        )
        for batch in batches:
            vocabulary, codes, bounds = tokenizer.split(batch["text"])
            data, offsets = to_utf8_buffer(
                pa.array(
                    [encoding_cache[word] for word in vocabulary], pa.large_binary()
                ).take(codes)
            )
            bounds = offsets[bounds] // ID_TYPE.itemsize
            token_ids = np.insert(
                np.frombuffer(data, np.uint32), bounds[1:], eos_id
            ).astype(ID_TYPE, copy=False)

            doc_lengths = np.diff(bounds) + 1
            chunk_counts = (doc_lengths + capacity - 1) // capacity
            doc_indices = parent_indices(chunk_counts)
            starts = capacity * concat_ranges(0, chunk_counts)
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            buffers = [
                None,
                pa.py_buffer(counts_to_bounds(lengths) * ID_TYPE.itemsize),
                pa.py_buffer(token_ids),
            ]
            chunks = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers)
            yield batch["doc_id"].take(
                doc_indices
            ), starts, lengths, chunks, doc_lengths[doc_indices]

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_texts(
        texts,
        chunk_batches,
        "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, pool_rows: int = 65_536, max_padding: float = 0.01
) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0.

    Chunks are randomly partitioned into pools of about ``pool_rows``, regardless of id or source, and each
    pool is packed by minimum bin slack. Only lengths are shuffled to the pools. Sequence ids are unique but
    not consecutive.

    Except for one sequence per pool, the padding fraction is at most ``max_padding`` for any chunk lengths.
    Chunks are kept intact where that limit allows. Otherwise some are split into several rows, each with its
    own ``length`` and, if those columns are present, its own ``start`` and ``ids``.

    All other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced.
    Both are null for chunks whose length is null or outside the range 1 to ``capacity``.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be from 0 to below 1")
    row_id_column = unique_column_name(chunks, "piece")
    part_column = unique_column_name(chunks, "part")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(row_id_column)
        parts = pack_and_split(pool["length"].to_numpy(), capacity, max_padding)
        fields = [
            parts.skipped,
            parts.length,
            (pool["pool"][0].as_py() << 32) + parts.bin,
            parts.offset,
        ]
        return pa.table(
            {
                row_id_column: pool[row_id_column].take(parts.item),
                part_column: pa.StructArray.from_arrays(fields, _PART_FIELDS),
            }
        )

    indexed_chunks = chunks.drop("sequence_id", "offset").withColumn(
        row_id_column, F.monotonically_increasing_id()
    )
    with low_footprint_conf(chunks.sparkSession):
        indexed_chunks, n_chunks = materialize_and_aggregate(indexed_chunks)
    pool_id = F.pmod(
        F.xxhash64(row_id_column), F.lit(max(1, ceil(n_chunks / pool_rows)))
    ).alias("pool")
    lengths = indexed_chunks.filter(F.col("length").between(1, capacity)).select(
        row_id_column, F.col("length").cast("long"), pool_id
    )
    assignments = lengths.groupBy("pool").applyInArrow(
        pack_pool, f"{row_id_column} BIGINT, {part_column} {_PART_TYPE}"
    )
    return _narrowed(
        indexed_chunks.join(assignments, row_id_column, "left"), F.col(part_column)
    ).drop(row_id_column, part_column)


def build_pack_manifest(
    docs: DataFrame, tokenizer_json: str, capacity: int, eos_id: int, **options: float
) -> DataFrame:
    """Run ``tokenize_and_chunk`` and ``pack_chunks``, replacing the token ids with an ``ids_crc32`` checksum.

    The token ids of unsplit chunks are neither stored nor shuffled. Only documents with a chunk that was split
    during packing are tokenized again. ``options`` are passed to ``pack_chunks``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    chunk_key = F.struct("doc_id", "start", "length", F.crc32("ids").alias("crc32"))
    is_split = F.col("length") < F.col("whole.length")

    def build_chunks(df: DataFrame) -> DataFrame:
        return tokenize_and_chunk(df, tokenizer_json, capacity, eos_id).withColumn(
            "whole", chunk_key
        )

    def select_manifest_columns(df: DataFrame, crc32: Column) -> DataFrame:
        return df.select(
            "doc_id",
            "start",
            "length",
            crc32.alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
        )

    with low_footprint_conf(docs.sparkSession):
        packed = pack_chunks(build_chunks(texts).drop("ids"), capacity, **options)
        packed, n_split = materialize_and_aggregate(packed, F.count_if(is_split))
        manifest = select_manifest_columns(
            packed.filter(~is_split), F.col("whole.crc32")
        )
        if not n_split:
            return manifest
        split_chunks = packed.filter(is_split)
        retokenized = build_chunks(
            join_skewed(
                texts,
                materialize_lookup(split_chunks.select("doc_id").distinct()),
                ["doc_id"],
                "semi",
            )
        )
        split_chunks = join_skewed(
            split_chunks,
            retokenized.select("whole", "ids").dropDuplicates(["whole"]),
            ["whole"],
        )
        token_ids = _slice_token_ids(
            F.col("start") - F.col("whole.start"), F.col("length")
        )
        return manifest.union(
            materialize(select_manifest_columns(split_chunks, F.crc32(token_ids)))
        )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per packed sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks.

    A sequence is padded to ``capacity`` unless its ``length`` is a power of two.
    """
    pad_hex = pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()
    concat_expr = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    byte_length_expr = (
        f"int({ID_TYPE.itemsize} * if(bit_count(length) = 1, length, {capacity}))"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
            F.expr("sum(length) AS length"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            f"rpad({concat_expr}, {byte_length_expr}, X'{pad_hex}') AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _narrowed(chunks: DataFrame, part: Column) -> DataFrame:
    """Slice each chunk to its ``part`` and add the part's sequence id and offset. Chunks with a null part are not sliced."""
    token_offset = F.coalesce(part["skipped"], F.lit(0))
    sliced_columns = {
        "length": F.coalesce(part["length"], "length"),
        "start": F.col("start") + token_offset,
        "ids": F.coalesce(_slice_token_ids(token_offset, part["length"]), "ids"),
    }
    expected_types = {"length": IntegralType, "start": IntegralType, "ids": BinaryType}
    matching_fields = [
        field
        for field in chunks.schema
        if isinstance(field.dataType, expected_types.get(field.name, ()))
    ]
    columns = {
        field.name: sliced_columns[field.name].cast(field.dataType)
        for field in matching_fields
    }
    return chunks.withColumns(
        {**columns, "sequence_id": part["sequence_id"], "offset": part["offset"]}
    )


def _slice_token_ids(token_offset: Column, length: Column) -> Column:
    return F.col("ids").substr(
        (token_offset * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
