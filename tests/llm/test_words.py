"""Tests that compare the vectorised tokeniser and batch helpers with plain Python references."""

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fillbook.llm.batches import map_groups, to_numpy_columns
from fillbook.llm.spans import SPANS_TYPE, merge_ranges, remove_spans
from fillbook.llm.words import ALPHANUMERIC, NON_BLANK, Words
from fillbook.runtime import session_settings
from tests.llm.support import frame
from tests.support.compare import collect_sorted_rows

TEXTS = st.lists(st.none() | st.text("aaaaAb0é語 \n.\0", max_size=60), max_size=6)
PATTERNS = {
    NON_BLANK: rb"[^\x00-\x20]+",
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_token_offsets_match_regex_and_hashes_match_only_for_equal_tokens(
    texts, alphabet
):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:], alphabet)
    expected = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer(PATTERNS[alphabet], (text or "").encode().lower())
    ]
    idx = np.arange(len(words.hashes))
    assert list(zip(words.texts, words.starts(idx), words.ends(idx))) == [
        (row, *m.span()) for row, m in expected
    ]
    tokens = [match[0] for _, match in expected]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=12), max_size=5))
def test_shingle_set_sizes_and_overlaps_match_python_sets(texts):
    shingles = Words(pa.array(map(" ".join, texts), pa.string())).shingle_sets(3)
    actual = [
        set(shingles.values[start:end]) for start, end in pairwise(shingles.bounds)
    ]
    expected = [
        {tuple(text[i : i + 3]) for i in range(max(len(text) - 2, 1)) if text}
        for text in texts
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_ranges_merge_only_within_their_group():
    merged = merge_ranges(
        np.array([1, 0, 0, 0, 1]), np.array([0, 5, 0, 9, 2]), np.array([9, 8, 5, 12, 3])
    )
    assert list(zip(*merged)) == [(0, 0, 8), (0, 9, 12), (1, 0, 9)]


def test_remove_spans_uses_byte_offsets(spark):
    rows = [
        (1, "é語 ab cd", [(2, 5), (9, 11)]),
        (2, "kept", []),
        (3, "kept", None),
        (4, None, None),
    ]
    texts_df = frame(spark, rows, f"id INT, text STRING, spans {SPANS_TYPE}")
    result_df = texts_df.select("id", remove_spans(F.col("text"), F.col("spans")))
    assert set(collect_sorted_rows(result_df)) == {
        (1, "é ab "),
        (2, "kept"),
        (3, "kept"),
        (4, None),
    }


def test_map_groups_keeps_groups_complete_and_sorted_across_batch_boundaries(spark):
    def collect_ids_by_key(batch):
        groups = groupby(zip(*to_numpy_columns(batch, "key", "id")), lambda row: row[0])
        return list(zip(*((key, [n for _, n in rows]) for key, rows in groups)))

    df = spark.range(100).selectExpr("bigint(sqrt(id)) AS key", "id")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_sorted_rows(
            map_groups(
                df, ["key"], collect_ids_by_key, "key BIGINT, ids ARRAY<BIGINT>", ["id"]
            )
        )
    assert actual == [(key, list(range(key**2, (key + 1) ** 2))) for key in range(10)]
