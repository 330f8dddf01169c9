"""Benchmark decontamination: detect and remove benchmark text in training data."""

import pickle
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import counts_to_bounds, list_array
from fillbook.llm.batches import Columns, unique_column_name, text_struct
from fillbook.llm.spans import remove_document_spans, merge_ranges
from fillbook.llm.suffix_automaton import SuffixAutomaton
from fillbook.llm.words import ALPHANUMERIC, Words
from fillbook.runtime import materialize, materialize_and_aggregate

# A run of matched words has word offsets [first, stop) and byte offsets [start, end) within its document.
_RUN_FIELDS = ("first", "stop", "start", "end")
_RUNS_TYPE = f"ARRAY<STRUCT<{', '.join(f'{name}: INT' for name in _RUN_FIELDS)}>>"
_HITS_SCHEMA = f"n_words BIGINT, runs {_RUNS_TYPE}, item_ids ARRAY<STRING>"


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str = "overlap",
    window: int = 13,
    max_coverage: float = 0.05,
    min_span_words: int = 1,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Add a struct column to ``docs`` (text) describing their n-gram overlap with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, and ASCII case is ignored. An n-gram
    is ``window`` consecutive words of an item; a shorter item is a single n-gram. A document word is a hit
    if it is part of a matching n-gram. The struct contains ``n_words``, ``n_hit``, the byte ``spans`` of
    at least ``min_span_words`` consecutive hits, the distinct matching ``item_ids`` as sorted strings,
    and ``contaminated``, which is true if there are hits and they cover at least ``max_coverage`` of the words.

    All rows and columns are preserved, including duplicate rows, and an existing ``column`` is
    overwritten. Null text has no words. An item without words matches nothing, and an item with a null id
    can match but is omitted from ``item_ids``. Either DataFrame may be empty.

    The documents are never shuffled. They are scanned by one automaton per ``automaton_bytes`` of
    distinct benchmark text, which limits how much data is sent to the executors at a time.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    hits_col = unique_column_name(docs, f"{column}_hits")
    hits = F.col(hits_col)
    text = F.col("text").cast("string")
    for shard_index, (automaton, item_ids) in enumerate(
        _build_automata(benchmark, window, automaton_bytes)
    ):
        new_hits = text_struct(partial(_scan, automaton, item_ids), _HITS_SCHEMA, text)
        if shard_index:
            docs = (
                materialize(docs)
                .withColumn(hits_col, F.array(hits, new_hits))
                .withColumn(hits_col, _merge_hits(hits))
            )
        else:
            docs = docs.withColumn(hits_col, new_hits)

    n_hit = F.aggregate(
        hits["runs"],
        F.lit(0).cast("long"),
        lambda total, run: total + run["stop"] - run["first"],
    )
    long_runs = F.filter(
        hits["runs"], lambda run: run["stop"] - run["first"] >= min_span_words
    )
    overlap = F.struct(
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.transform(long_runs, lambda run: run.dropFields("first", "stop")).alias(
            "spans"
        ),
        F.array_sort(F.array_distinct(F.array_compact(hits["item_ids"]))).alias(
            "item_ids"
        ),
        ((n_hit > 0) & (F.try_divide(n_hit, hits["n_words"]) >= max_coverage)).alias(
            "contaminated"
        ),
    )
    return docs.withColumn(column, overlap).drop(hits_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_span_words: int = 13, **options: float
) -> DataFrame:
    """Drop the documents that ``with_overlap`` flags as contaminated, and remove long matched spans from the rest.

    Spans shorter than ``min_span_words`` count towards coverage but are not removed, because short items
    such as "none of the above" also occur in uncontaminated text.
    """
    column = unique_column_name(docs, "overlap")
    annotated = with_overlap(
        docs, benchmark, column, min_span_words=min_span_words, **options
    )
    return remove_document_spans(
        annotated.filter(~F.col(column)["contaminated"]), F.col(column)["spans"]
    ).drop(column)


def _build_automata(
    benchmark: DataFrame, window: int, automaton_bytes: int
) -> Iterator[tuple[SuffixAutomaton, pa.Array]]:
    """Yield at least one (automaton, item ids) pair. Automata are built on executors and collected one at a time."""

    def build_shard(items: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(
            Words(items["text"].combine_chunks(), ALPHANUMERIC), window
        )
        return pa.table(
            {
                "built": [
                    cloudpickle.dumps((automaton, items["item_id"].combine_chunks()))
                ]
            }
        )

    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    items, total_bytes = materialize_and_aggregate(items, F.sum(F.octet_length("text")))
    if not total_bytes:
        empty = pa.array([], pa.string())
        yield SuffixAutomaton(Words(empty), window), empty
        return
    shards = ceil(total_bytes / automaton_bytes)
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards))
    ).repartition(shards, "shard")
    automata = materialize(
        items.groupBy("shard")
        .applyInArrow(build_shard, "built BINARY")
        .coalesce(shards)
    )
    for row in automata.toLocalIterator():
        yield pickle.loads(row.built)


def _scan(automaton: SuffixAutomaton, item_ids: pa.Array, texts: pa.Array) -> Columns:
    words = Words(texts, ALPHANUMERIC)
    first, stop, states = automaton.occurrences(words)

    docs, states = np.divmod(np.unique(words.texts[first] << 32 | states), 1 << 32)
    counts, items = automaton.items_of(states)
    docs, items = np.divmod(np.unique(np.repeat(docs, counts) << 32 | items), 1 << 32)
    matched_ids = list_array(
        counts_to_bounds(np.bincount(docs, minlength=len(texts))), item_ids.take(items)
    )

    docs, first, stop = merge_ranges(words.texts[first], first, stop)
    fields = [
        first - words.bounds[docs],
        stop - words.bounds[docs],
        words.starts(first),
        words.ends(stop - 1),
    ]
    runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    return (
        words.counts,
        list_array(counts_to_bounds(np.bincount(docs, minlength=len(texts))), runs),
        matched_ids,
    )


def _merge_hits(hits: Column) -> Column:
    """Combine an array of hit structs into one, merging overlapping or adjacent runs."""

    def merge_run(merged: Column, run: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended = last.withField("stop", F.greatest(last["stop"], run["stop"]))
        extended = extended.withField("end", F.greatest(last["end"], run["end"]))
        replaced = F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended)
        return F.when(run["first"] <= last["stop"], replaced).otherwise(
            F.array_append(merged, run)
        )

    return F.struct(
        hits[0]["n_words"].alias("n_words"),
        F.aggregate(
            F.sort_array(F.flatten(hits["runs"])), F.array().cast(_RUNS_TYPE), merge_run
        ).alias("runs"),
        F.flatten(hits["item_ids"]).alias("item_ids"),
    )
