"""Tests for token counting and sequence packing, checked against full-text encoding by the tokenizers library."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import combinations, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fillbook.llm import queries
from fillbook.llm.bin_slack import best_subset_sum, pack_and_split, pack_lengths
from fillbook.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_and_chunk,
    build_pack_manifest,
    pack_chunks,
)
from fillbook.llm.pretokens import BoundedCache, PreTokenizer, read_tokenizer
from fillbook.llm.token_counts import count_tokens
from tests.llm.support import (
    assert_clashing_columns_kept,
    frame,
    make_text,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_rows

BYTES = queries.COUNTING_TOKENIZER
WORDS = queries.PACKING_TOKENIZER
EDGE_CASE_FRAGMENTS = [
    *" '\n\tsdé1²!Σİ語😀\0\x1c\x85\xa0́　",
    "  ",
    "'re",
    "'LL",
    "'ve",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=5)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "It's  <|endoftext|>\n\n"),
    (3, "b"),
    (None, "x" * 5_000),
    (4, make_text(30_000, 4)),
]


@cache
def tokenizers_for(name: str) -> tuple[PreTokenizer, Tokenizer]:
    return PreTokenizer(read_tokenizer(name)), Tokenizer.from_str(read_tokenizer(name))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return tokenizers_for(name)[1].encode(text or "", add_special_tokens=False).ids


def encode_via_pre_tokens(tokenizer: PreTokenizer, texts: list[str]) -> list[list[int]]:
    vocabulary, codes, bounds = tokenizer.split(pa.array(texts, pa.string()))
    return [
        [
            token_id
            for code in codes[start:end]
            for token_id in tokenizer.pieces(vocabulary[code])
        ]
        for start, end in pairwise(bounds)
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, database=None, max_examples=600)
@given(TEXTS)
def test_pre_token_encoding_matches_reference_tokenizer(name, texts):
    assert encode_via_pre_tokens(tokenizers_for(name)[0], texts) == [
        encode_with_reference(name, text) for text in texts
    ]


def test_unrecognized_tokenizer_config_falls_back_to_library_splitting():
    config = json.loads(read_tokenizer(BYTES))
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["Hello there", "", "a<|endoftext|>b"]
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_via_pre_tokens(PreTokenizer(json.dumps(config)), texts) == expected


def test_bounded_cache_respects_size_limit():
    squares = BoundedCache(lambda n: n * n, limit=3)
    assert [squares[n] for n in range(10)] == [n * n for n in range(10)]
    assert len(squares) <= 3


@pytest.mark.parametrize("common_pre_tokens", [0, 50, 100_000])
def test_token_counts_are_independent_of_broadcast_size(spark, common_pre_tokens):
    rows = EDGE_CASE_ROWS * 2
    counts_df = count_tokens(
        with_clashing_columns(frame(spark, rows)),
        read_tokenizer(BYTES),
        common_pre_tokens,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(BYTES, text)))
        for doc_id, text in rows
    ]
    assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 40))
def test_best_subset_sum_matches_brute_force(items, capacity):
    best_subset = best_subset_sum(
        np.bincount(items, minlength=21).tolist(), sorted(set(items)), capacity
    )
    subset_sums = [
        sum(subset)
        for size in range(len(items) + 1)
        for subset in combinations(items, size)
    ]
    assert best_subset <= Counter(items)
    assert sum(best_subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_packing_fills_bins_that_first_fit_underfills():
    lengths = np.array([5, 4, 4, 3, 2, 2] * 1000)
    bins, offsets = pack_lengths(lengths, 10)
    assert set(np.bincount(bins, lengths)) == {10}
    assert len(set(zip(bins, offsets))) == len(lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=40),
    st.sampled_from([0, 0.01, 0.3]),
)
def test_split_items_are_complete_and_packed_contiguously_within_slack_limit(
    items, max_slack
):
    parts = pack_and_split(np.array(items), 20, max_slack)

    def sum_contiguous_lengths(groups: np.ndarray, starts: np.ndarray) -> Counter:
        end_offsets = Counter()
        for group, start, length in sorted(zip(groups, starts, parts.length)):
            assert start == end_offsets[group] and length > 0
            end_offsets[group] += length
        return end_offsets

    bin_loads = sum_contiguous_lengths(parts.bin, parts.offset)
    assert sum_contiguous_lengths(parts.item, parts.skipped) == dict(enumerate(items))
    assert max(bin_loads.values()) <= 20
    assert len(bin_loads) <= ceil(sum(items) / (20 * (1 - max_slack)))


def test_splits_items_only_as_needed_to_meet_slack_limit():
    assert (
        len(pack_and_split(np.array([5, 4, 4, 3, 2, 2] * 10 + [1]), 10, 0).item) == 61
    )
    assert sorted(pack_and_split(np.array([6, 6, 6]), 10, 0).length) == [2, 4, 6, 6]
    assert sorted(pack_and_split(np.array([6, 6, 6]), 10, 0.4).length) == [6, 6, 6]


def test_documents_just_over_half_sequence_length_are_split_instead_of_padded(spark):
    texts = [
        " ".join(
            "abcdefghijk"[(n + position * position) % 11] for position in range(50)
        )
        for n in range(60)
    ]
    rows = [(None if n % 3 == 0 else n % 7, text) for n, text in enumerate(texts)] * 2
    docs_df = with_clashing_columns(frame(spark, rows))
    tokenizer = read_tokenizer(WORDS)
    packed_df = pack_chunks(tokenize_and_chunk(docs_df, tokenizer, 96, 2), 96)
    chunks = packed_df.collect()

    actual = [
        (chunk.doc_id, *entry)
        for chunk in chunks
        for entry in enumerate(np.frombuffer(chunk.ids, ID_TYPE), chunk.start)
    ]
    expected = [
        (doc_id, *entry)
        for doc_id, text in rows
        for entry in enumerate([*encode_with_reference(WORDS, text), 2])
    ]
    assert Counter(actual) == Counter(expected)
    assert len({chunk.sequence_id for chunk in chunks}) == ceil(120 * 51 / (96 * 0.99))

    manifest_df = build_pack_manifest(docs_df, tokenizer, 96, 2)
    assert collect_sorted_rows(manifest_df) == collect_sorted_rows(
        packed_df.withColumn("ids_crc32", F.crc32("ids")), *manifest_df.columns
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[4:],
        *((10 + n, make_text(n % 17, n % 40)) for n in range(120)),
    ]
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(frame(spark, rows)), read_tokenizer(WORDS), 96, 2
    )
    packed_df = pack_chunks(chunks_df, 96, pool_rows=500)
    sequences = {}
    for sequence_id, length, ids in collect_sorted_rows(
        assemble_sequences(packed_df, 96, 7), "sequence_id", "length", "ids"
    ):
        sequences[sequence_id] = np.frombuffer(ids, ID_TYPE).tolist()
        assert sequences[sequence_id][length:] == (
            [] if length.bit_count() == 1 else [7] * (96 - length)
        )
    token_ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for doc_id, _, length, sequence_id, offset in collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        token_ids_by_doc[doc_id] += sequences[sequence_id][offset : offset + length]
    assert token_ids_by_doc == {
        doc_id: [*encode_with_reference(WORDS, text), 2] for doc_id, text in rows
    }


def test_packs_duplicate_chunks_and_leaves_invalid_lengths_unassigned(spark):
    chunks_df = with_clashing_columns(
        frame(spark, [(4,), (4,), (None,), (0,), (9,)], "length BIGINT")
    )
    packed_df = pack_chunks(chunks_df.selectExpr("*", "'old' AS offset"), 8)
    assert set(collect_sorted_rows(packed_df, "length", "offset")) == {
        (4, 0),
        (4, 4),
        (None, None),
        (0, None),
        (9, None),
    }
    assert_clashing_columns_kept(packed_df.drop("sequence_id", "offset"), chunks_df)


def test_queries_match_reference_tokenizer_with_under_one_percent_padding(
    spark, data_dir
):
    corpus_dir = str(data_dir / "sf0.01")
    texts = collect_sorted_rows(
        queries.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(encode_with_reference(BYTES, text)))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(queries.document_tokens(spark, corpus_dir)) == [
        (*row, row[2] > 512) for row in expected_counts
    ]

    token_ids_by_doc = {
        doc_id: np.array([*encode_with_reference(WORDS, text), 2], ID_TYPE)
        for doc_id, text in texts
    }
    chunks = (
        queries.packed_documents(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids_by_doc[chunk.doc_id])
    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *offsets, end = np.cumsum([0, *(chunk.length for chunk in sequence)])
        assert [chunk.offset for chunk in sequence] == offsets
        assert end <= 4096
    assert (
        sum(chunk.length for chunk in chunks)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 4096 * len(sequences)
    )
