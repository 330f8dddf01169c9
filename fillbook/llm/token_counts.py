"""Per-document token counts, computed without materializing each document's token ids."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import counts_to_bounds, list_array, list_sums, parent_indices
from fillbook.llm.batches import Columns, low_footprint_conf, map_texts
from fillbook.llm.pretokens import PreTokenizer
from fillbook.operators.joins import join_skewed
from fillbook.runtime import materialize

# Longer pre-tokens are never broadcast, which bounds the broadcast in bytes as well as in rows.
_MAX_COMMON_LENGTH = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    max_common_pre_tokens: int = 262_144,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Return doc_id, ``n_bytes`` (UTF-8) and ``n_tokens`` (no special tokens added) per row of ``docs`` (doc_id, text).

    Subword pieces are counted once per distinct pre-token in the corpus, joined to each document's pre-token
    frequencies, and summed. The hot join keys are the ``max_common_pre_tokens`` most frequent pre-tokens in a
    sample of about ``sample_rows`` documents. They are broadcast and joined map-side, and only the rest
    are shuffled. The sample affects only the join strategy for a pre-token, never the counts.

    Null text is treated as empty. Rows with null or duplicate ids are counted separately. Other columns are ignored,
    and empty input gives empty output. Invalid UTF-8 bytes are counted as stored and tokenized as U+FFFD.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with low_footprint_conf(docs.sparkSession):
        sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
        common_piece_counts = _count_pieces(
            _find_common_pre_tokens(sample, tokenizer_json, max_common_pre_tokens),
            tokenizer_json,
        ).toArrow()
        partial_counts = _count_common_tokens(
            texts, tokenizer_json, common_piece_counts
        )
        partial_counts = materialize(
            partial_counts.withColumn("row", F.monotonically_increasing_id())
        )
        rare_pre_tokens = partial_counts.select("row", F.inline("rare"))
        rare_piece_counts = materialize(
            _count_pieces(
                rare_pre_tokens.select("pre_token").distinct(), tokenizer_json
            )
        )
    rare_totals = (
        join_skewed(rare_pre_tokens, rare_piece_counts, ["pre_token"])
        .groupBy("row")
        .agg(F.expr("sum(frequency * pieces) AS rest"))
    )
    return partial_counts.join(rare_totals, "row", "left").selectExpr(
        "doc_id", "n_bytes", "n_common + coalesce(rest, 0) AS n_tokens"
    )


def _find_common_pre_tokens(
    texts: DataFrame, tokenizer_json: str, limit: int
) -> DataFrame:
    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = PreTokenizer(tokenizer_json)
        for batch in batches:
            pre_tokens = tokenizer.split(batch["text"])
            yield pre_tokens.vocabulary, np.bincount(pre_tokens.codes)

    frequencies = map_texts(
        texts.select("text"), count_frequencies, "pre_token STRING, frequency BIGINT"
    )
    totals = (
        frequencies.filter(F.length("pre_token") <= _MAX_COMMON_LENGTH)
        .groupBy("pre_token")
        .sum("frequency")
    )
    return (
        totals.orderBy(F.desc("sum(frequency)"), "pre_token")
        .limit(limit)
        .select("pre_token")
    )


def _count_pieces(pre_tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    def count_partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = PreTokenizer(tokenizer_json)
        for batch in batches:
            yield batch["pre_token"], list(
                map(tokenizer.count_pieces, batch["pre_token"].to_pylist())
            )

    return map_texts(
        pre_tokens, count_partition_pieces, "pre_token STRING, pieces INT", "pre_token"
    )


def _count_common_tokens(
    texts: DataFrame, tokenizer_json: str, common_piece_counts: pa.Table
) -> DataFrame:
    """Return each document's token count from common pre-tokens and the frequencies of its ``rare`` pre-tokens."""

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = PreTokenizer(tokenizer_json)
        lookup = dict(
            zip(
                common_piece_counts["pre_token"].to_numpy(),
                common_piece_counts["pieces"].to_numpy().tolist(),
            )
        )
        for batch in batches:
            vocabulary, codes, bounds = tokenizer.split(batch["text"])
            piece_counts = np.fromiter(
                map(lookup.get, vocabulary, repeat(0)), np.int64, len(vocabulary)
            )
            packed_keys, frequency = np.unique(
                parent_indices(np.diff(bounds)) << 32 | codes, return_counts=True
            )
            row_idx, codes = packed_keys >> 32, packed_keys & 0xFFFFFFFF
            bounds = np.searchsorted(row_idx, np.arange(len(batch) + 1))
            is_rare = piece_counts[codes] == 0
            rare_pre_tokens = pa.array(
                [vocabulary[code] for code in codes[is_rare].tolist()], pa.string()
            )
            rare_entries = pa.StructArray.from_arrays(
                [rare_pre_tokens, frequency[is_rare]], ["pre_token", "frequency"]
            )
            yield (
                batch["doc_id"],
                pc.binary_length(batch["text"]).fill_null(0),
                list_sums(frequency * piece_counts[codes], bounds),
                list_array(counts_to_bounds(list_sums(is_rare, bounds)), rare_entries),
            )

    schema = "doc_id BIGINT, n_bytes BIGINT, n_common BIGINT, rare ARRAY<STRUCT<pre_token: STRING, frequency: BIGINT>>"
    return map_texts(texts, count_partition_tokens, schema)
