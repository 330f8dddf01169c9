"""Tests for the suffix automaton and benchmark overlap detection, checked against a brute-force n-gram search."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm import queries
from fillbook.llm.decontamination import decontaminate, with_overlap
from fillbook.llm.suffix_automaton import SuffixAutomaton
from fillbook.llm.words import Words
from tests.llm.support import (
    assert_clashing_columns_kept,
    assert_matches_corpus_sql,
    frame,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
RESULT_FIELDS = (
    "doc_id",
    "overlap.n_words",
    "overlap.n_hit",
    "overlap.item_ids",
    "overlap.contaminated",
)


def as_words(texts: list[str]) -> Words:
    return Words(pa.array(map(" ".join, texts), pa.string()))


@settings(deadline=None, database=None, max_examples=400)
@given(
    items=st.lists(st.text("abc", max_size=9), max_size=5),
    texts=st.lists(st.text("abcd", max_size=20), max_size=3),
    window=st.integers(1, 5),
)
def test_automaton_finds_all_ngram_occurrences(items, texts, window):
    automaton = SuffixAutomaton(as_words(items), window)
    doc_words = as_words(texts)
    starts, stops, states = automaton.occurrences(doc_words)
    counts, item_indices = automaton.items_of(states)
    expected = {
        (offset + start, offset + start + size, item_index)
        for offset, text in zip(doc_words.bounds, texts)
        for item_index, item in enumerate(items)
        if (size := min(window, len(item)))
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    }
    assert (
        set(zip(starts.repeat(counts), stops.repeat(counts), item_indices)) == expected
    )


def test_computes_hits_and_coverage_with_single_and_multiple_automata(spark):
    item_words = words(20, "item")
    items = [
        (10, " ".join(item_words[:15])),
        (9, " ".join(item_words[5:])),
        (2, "Yes, 42!"),
        (2, "yes 42"),
        (None, "unnamed"),
    ]
    benchmark_df = frame(spark, [*items, (3, None), (4, "?!")], ITEMS_SCHEMA)
    rows = [
        (1, " ".join(item_words)),
        (2, " ".join(item_words[:12])),
        (3, f"{make_text(38, 3)} YES-42"),
        (4, f"{make_text(39, 4)} yes 42"),
        (5, None),
        (6, "unnamed"),
        (6, "unnamed"),
    ]
    for automaton_bytes in (1 << 20, 70):
        overlap_df = with_overlap(
            frame(spark, rows), benchmark_df, automaton_bytes=automaton_bytes
        )
        assert collect_sorted_rows(overlap_df, *RESULT_FIELDS) == [
            (1, 20, 20, ["10", "9"], True),
            (2, 12, 0, [], False),
            (3, 40, 2, ["2"], True),
            (4, 41, 2, ["2"], False),
            (5, 0, 0, [], False),
            (6, 1, 1, [], True),
            (6, 1, 1, [], True),
        ]


def test_drops_contaminated_documents_and_removes_only_matched_spans_from_others(spark):
    item = make_text(30, "item")
    long_text = make_text(300_000, "long")
    rows = [
        (1, item),
        (2, f"{long_text} «{make_text(1, 0)}» ({item})."),
        (3, None),
        (4, ""),
        (None, "clean"),
    ]
    docs_df = with_clashing_columns(frame(spark, rows))
    decontaminated_df = decontaminate(
        docs_df, with_clashing_columns(frame(spark, [(1, item)], ITEMS_SCHEMA))
    )
    assert set(collect_sorted_rows(decontaminated_df, "doc_id", "text")) == {
        (2, f"{long_text} «{make_text(1, 0)}» ()."),
        *rows[2:],
    }
    assert_clashing_columns_kept(decontaminated_df, docs_df)


def test_short_spans_count_towards_coverage_but_are_not_removed(spark):
    short_item = make_text(12, "short")
    long_item = make_text(13, "long")
    body = make_text(600, "body")
    benchmark_df = frame(spark, [(1, short_item), (2, long_item)], ITEMS_SCHEMA)
    docs_df = frame(
        spark,
        [
            (1, f"{short_item} {body} {long_item}"),
            (2, f"{short_item} {make_text(100, 2)}"),
        ],
    )
    assert collect_sorted_rows(decontaminate(docs_df, benchmark_df)) == [
        (1, f"{short_item} {body} ")
    ]
    assert collect_sorted_rows(
        decontaminate(docs_df, benchmark_df, min_span_words=12)
    ) == [(1, f" {body} ")]


def test_empty_benchmark_has_no_overlap(spark):
    overlap_df = with_overlap(
        frame(spark, [(1, "two words")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(overlap_df, *RESULT_FIELDS) == [(1, 2, 0, [], False)]


def test_benchmark_overlap_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    assert_matches_corpus_sql(
        queries.benchmark_overlap(spark, str(corpus_dir)),
        "benchmark_overlap",
        corpus_dir,
    )
