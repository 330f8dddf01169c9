"""Substring deduplication: remove exact and near duplicates of passages in earlier documents.

1. Each document's passages are grouped into compact windows under several hash functions.
2. Each window is linked to the earliest window with the same min-hash, so a passage shared by a million
   documents produces a million rows rather than all pairs.
3. A document's linked windows go through an interval join. Where enough of them overlap, excerpts of
   the document and of each source are fetched and compared.
4. The earliest window with a min-hash may share only a phrase with the later ones, masking matches among
   them. Potentially masked windows are checked against all others with the same min-hash: identical
   windows are deduplicated, and the distinct ones are compared in tiles of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.llm.arrays import parent_indices, run_bounds
from fillbook.llm.batches import (
    Columns,
    unique_column_name,
    low_footprint_conf,
    map_groups,
    map_texts,
    to_numpy_columns,
    materialize,
)
from fillbook.llm.passages import (
    EXCERPT_ORDER,
    REPEATED_SPAN_SCHEMA,
    REQUEST_SCHEMA,
    SIGNATURE_SCHEMA,
    TILE_KEYS,
    VERIFICATION_SCHEMA,
    PassageSearchConfig,
)
from fillbook.llm.spans import (
    SPANS_TYPE,
    remove_document_spans,
    merge_ranges,
    build_span_lists,
)
from fillbook.operators.joins import join_skewed, materialize_lookup

_LOCATION_COLUMNS = ("doc_id", "start", "end")
_SOURCE_COLUMNS = ("source_id", "source_start", "source_end")
# Number of signature rows that a task links map-side before the shuffle.
_LINK_BATCH_SIZE = 400_000
# Windows sharing a min-hash are partitioned into blocks of about this many text bytes; a tile holds two blocks.
_BLOCK_BYTES = 3 << 20


def with_repeated_spans(
    docs: DataFrame,
    output_col: str = "spans",
    search: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Add to ``docs`` (doc_id, text) the sorted byte spans of passages duplicated from a document with a lower id.

    Exact duplicates of passages in earlier documents are always found. A near duplicate is found if enough
    of its min-hashes match, regardless of which other documents share them: with the defaults, recall is
    97% at the similarity threshold. Words are split on ASCII whitespace and control characters,
    and ASCII case is ignored. Passages repeated only within a single document are not marked.

    All rows and columns are preserved, and an existing ``output_col`` is replaced. Rows with a null id or
    a null or short text get no spans. Duplicate rows get the same spans and are not matched against each
    other; if different texts share an id, only one gets spans. Empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    with low_footprint_conf(docs.sparkSession):
        windows = _link_to_first_occurrence(texts, search.sign_windows)
        requests = materialize(
            map_groups(
                windows,
                ["doc_id"],
                search.join_intervals,
                REQUEST_SCHEMA,
                ["source_id"],
            )
        )
        excerpts = _fetch_excerpts(requests, texts)
        verification_results = materialize(
            map_groups(
                excerpts, ["doc_id"], search.verify, VERIFICATION_SCHEMA, EXCERPT_ORDER
            )
        )
        masked_repeats = _find_masked_repeats(
            verification_results.filter("text IS NOT NULL"), search
        )
        spans = materialize_lookup(
            _merge_document_spans(verification_results, masked_repeats)
        )

    id_col, checksum_col, spans_col = (
        unique_column_name(docs, f"{output_col}_{name}") for name in spans.columns
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.xxhash64(F.col("text").cast("string")) == F.col(checksum_col)
    )
    joined = docs.join(
        spans.toDF(id_col, checksum_col, spans_col), join_condition, "left"
    )
    return joined.withColumn(
        output_col, F.coalesce(spans_col, F.array().cast(SPANS_TYPE))
    ).drop(id_col, checksum_col, spans_col)


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` and drop documents left blank by the removal."""
    spans_col = unique_column_name(docs, "spans")
    return remove_document_spans(
        with_repeated_spans(docs, spans_col, search), F.col(spans_col)
    ).drop(spans_col)


def _link_to_first_occurrence(
    texts: DataFrame, signature_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the signature rows whose key occurs earlier, each with the key's first location as its source.

    Only a task's earliest row for a key (its leader) is compared across tasks. The remaining rows inherit
    their leader's source in a second step, so a hot key is never concentrated in one task.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return map(_add_first_occurrence, _concat_batches(map(signature_fn, batches)))

    signatures = map_texts(
        texts,
        link_partition,
        f"{SIGNATURE_SCHEMA}, leader STRUCT<doc_id: BIGINT, start: INT, end: INT>",
    )
    location = F.struct(*_LOCATION_COLUMNS)
    first_location = F.min(location).over(Window.partitionBy("key", "leader"))
    linked = signatures.withColumns(
        {"source": F.coalesce("leader", first_location), "leads": F.isnull("leader")}
    )
    linked = materialize(
        linked.filter(~F.col("leads") | (F.col("source") != location)).drop("leader")
    )

    leaders = linked.filter("leads")
    followers = linked.filter("NOT leads")
    leader_sources = leaders.groupBy("key", location.alias("source")).agg(
        F.first("source").alias("onward")
    )
    followers = followers.join(leader_sources, ["key", "source"], "left").withColumn(
        "source", F.coalesce("onward", "source")
    )
    source_columns = [
        F.col("source")[field].alias(name)
        for field, name in zip(_LOCATION_COLUMNS, _SOURCE_COLUMNS)
    ]
    columns = ["key", *_LOCATION_COLUMNS, "stop", *source_columns]
    return leaders.select(*columns).union(followers.select(*columns))


def _concat_batches(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(part)
        n_rows += part.shape[1]
        if n_rows >= _LINK_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def _add_first_occurrence(signed: np.ndarray) -> Columns:
    """Append the location of the first occurrence of each row's key, or null for the first occurrence itself."""
    keys, doc_ids, start, _, end = signed
    _, codes, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    duplicate_idx = np.flatnonzero(key_counts[codes] > 1)
    duplicate_idx = duplicate_idx[
        np.lexsort((start[duplicate_idx], doc_ids[duplicate_idx], keys[duplicate_idx]))
    ]
    key_bounds = run_bounds(keys[duplicate_idx])
    leader_idx = np.arange(len(keys))
    leader_idx[duplicate_idx] = np.repeat(
        duplicate_idx[key_bounds[:-1]], np.diff(key_bounds)
    )
    location = [
        doc_ids[leader_idx],
        start[leader_idx].astype(np.int32),
        end[leader_idx].astype(np.int32),
    ]
    return [
        *signed,
        pa.StructArray.from_arrays(
            location,
            _LOCATION_COLUMNS,
            mask=pa.array(leader_idx == np.arange(len(keys))),
        ),
    ]


def _fetch_excerpts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each request to its excerpt (``text``) and a ``checksum`` of the full document text.

    Requests grow with the corpus, so they are never broadcast.
    """
    docs = texts.selectExpr(
        "doc_id AS holder", "xxhash64(text) AS checksum", "binary(text) AS text"
    )
    excerpt = F.expr("substring(text, held_start + 1, held_end - held_start)")
    return (
        docs.join(requests.hint("merge"), "holder")
        .withColumn("text", excerpt)
        .drop("held_end")
    )


def _find_masked_repeats(windows: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the spans of masked windows that exactly or nearly duplicate an earlier window with the same key."""
    windows = windows.withColumn("digest", F.xxhash64("key", "text"))
    aggregated = windows.groupBy("key", "digest").agg(
        F.min(F.struct("doc_id", "start", "text")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    distinct_windows = materialize(
        aggregated.select("key", "digest", "first.*", "last_id")
    )
    duplicate_sources = distinct_windows.filter("last_id > doc_id").selectExpr(
        "digest", "doc_id AS source_id"
    )
    exact_matches = join_skewed(
        windows.select("digest", *_LOCATION_COLUMNS),
        duplicate_sources.hint("merge"),
        ["digest"],
    )

    block_counts = distinct_windows.groupBy("key").agg(
        F.expr(f"ceil(sum(length(text)) / {_BLOCK_BYTES}) AS blocks"),
        F.expr("min(doc_id) < max(doc_id) AS shared"),
    )
    # A tile also compares each of its blocks with itself, so only single-block keys need a diagonal tile.
    tile_members = (
        join_skewed(
            distinct_windows, block_counts.filter("shared").hint("merge"), ["key"]
        )
        .selectExpr(
            "*",
            "pmod(digest, blocks) AS own",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .filter("own != other OR blocks = 1")
        .selectExpr(
            "key",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "doc_id",
            "start",
            "text",
        )
    )
    near_matches = map_groups(
        tile_members,
        TILE_KEYS,
        search.compare_holders,
        REPEATED_SPAN_SCHEMA,
        ["doc_id"],
    )
    return near_matches.union(
        exact_matches.filter("doc_id > source_id").select(*_LOCATION_COLUMNS)
    )


def _merge_document_spans(
    verification_results: DataFrame, masked_repeats: DataFrame
) -> DataFrame:
    """Merge verified spans and masked repeats. Every document with a masked repeat also has a verification result."""

    def merge_spans(batch: pa.RecordBatch) -> Columns:
        doc_ids, start, end, is_repeat = to_numpy_columns(
            batch, "doc_id", "start", "end", "repeats"
        )
        bounds = run_bounds(doc_ids)
        doc_idx = parent_indices(np.diff(bounds))
        spans = build_span_lists(
            len(bounds) - 1,
            *merge_ranges(doc_idx[is_repeat], start[is_repeat], end[is_repeat]),
        )
        return doc_ids[bounds[:-1]], batch["checksum"].take(bounds[1:] - 1), spans

    span_rows = verification_results.selectExpr(
        *_LOCATION_COLUMNS, "checksum", "text IS NULL AS repeats"
    )
    span_rows = span_rows.union(
        masked_repeats.selectExpr(*_LOCATION_COLUMNS, "NULL", "true")
    )
    merged = map_groups(
        span_rows,
        ["doc_id"],
        merge_spans,
        f"doc_id BIGINT, checksum BIGINT, spans {SPANS_TYPE}",
        ["checksum"],
    )
    return merged.filter("size(spans) > 0")
