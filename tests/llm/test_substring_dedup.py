"""Tests for compact windows against sliding-window minima, and for duplicate spans against a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm import queries, resemblance, substring_dedup
from fillbook.llm.arrays import counts_to_bounds, splitmix64
from fillbook.llm.compact_windows import build_compact_windows
from fillbook.llm.passages import PassageSearchConfig
from fillbook.llm.substring_dedup import remove_repeated_passages, with_repeated_spans
from fillbook.llm.words import Words
from tests.llm.support import (
    assert_clashing_columns_kept,
    frame,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_rows


def find_exact_duplicate_words(
    texts: dict[int, str], passage_words: int = 50
) -> dict[int, set[int]]:
    """Return, per document, the indices of words in passages that also occur in a document with a lower ID."""
    first_doc_by_passage, duplicate_indices = {}, {}
    for doc_id, text in sorted(texts.items()):
        tokens, duplicate_indices[doc_id] = text.encode().lower().split(), set()
        for start in range(len(tokens) - passage_words + 1):
            if (
                first_doc_by_passage.setdefault(
                    b" ".join(tokens[start : start + passage_words]), doc_id
                )
                != doc_id
            ):
                duplicate_indices[doc_id].update(range(start, start + passage_words))
    return duplicate_indices


def find_near_duplicate_words(text: str, source: str) -> set[int]:
    """Find, by brute force, the word indices of passages similar to a source span with the same first and last words."""

    def build_shingles(tokens: list[str]) -> set[tuple]:
        return {tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)}

    text_words = text.split()
    source_words = source.split()
    duplicate_indices = set()
    for start in range(len(text_words) - 49):
        passage_shingles = build_shingles(text_words[start : start + 50])
        for first in (
            n for n, word in enumerate(source_words) if word == text_words[start]
        ):
            for last in (
                n
                for n, word in enumerate(source_words)
                if word == text_words[start + 49]
            ):
                candidate_shingles = build_shingles(source_words[first : last + 1])
                if (
                    len(passage_shingles & candidate_shingles)
                    / len(passage_shingles | candidate_shingles)
                    >= 0.8
                ):
                    duplicate_indices.update(range(start, start + 50))
    return duplicate_indices


def get_word_indices_in_spans(text: str, spans: list[dict]) -> set[int]:
    word_offsets = enumerate(
        match.span() for match in re.finditer(rb"\S+", text.encode())
    )
    return {
        n
        for n, (start, end) in word_offsets
        if any(s["start"] <= start and end <= s["end"] for s in spans)
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_passage_belongs_to_one_window_keyed_by_its_min_hash(texts, width):
    hashes = splitmix64(
        np.array([token for text in texts for token in text], np.uint64)
    )
    bounds = counts_to_bounds([len(text) for text in texts])
    windows = zip(*build_compact_windows(hashes, bounds, width))
    actual = [
        (start, key) for key, first, last in windows for start in range(first, last + 1)
    ]
    starts = [
        start
        for doc_start, doc_end in zip(bounds, bounds[1:])
        for start in range(doc_start, doc_end - width + 1)
    ]
    assert actual == [(start, hashes[start : start + width].min()) for start in starts]


def test_single_repeated_token_produces_one_window():
    assert (
        len(
            build_compact_windows(
                np.full(200_000, 7, np.uint64), np.array([0, 200_000]), 46
            ).key
        )
        == 1
    )


def test_finds_all_exact_duplicates_when_their_lines_occur_in_earlier_documents(
    spark, either_size
):
    lines = [
        make_text(random.Random(seed).randint(15, 45), f"line {seed}")
        for seed in range(6)
    ]
    texts = [
        f"{make_text(40, n)} {line} {make_text(40, -n - 1)}"
        for n, line in enumerate(lines)
    ]
    for seed in range(60):
        rng = random.Random(seed)
        texts.append(
            "\n".join(
                rng.choice([*lines, make_text(20, (seed, part))])
                for part in range(rng.randint(1, 7))
            )
        )
    texts = dict(enumerate(texts))
    spans_df = with_repeated_spans(
        frame(spark, texts.items()).repartition(3),
        search=PassageSearchConfig(similarity=1.0),
    )
    assert {
        doc_id: get_word_indices_in_spans(text, spans)
        for doc_id, text, spans in collect_sorted_rows(spans_df)
    } == find_exact_duplicate_words(texts)


def test_removes_near_duplicate_passages_and_keeps_short_or_dissimilar_ones(spark):
    passage = words(120, "passage")

    def make_row(doc_id: int, body_words: list[str]) -> tuple[int, str]:
        return (
            doc_id,
            f"{make_text(60, doc_id)} {' '.join(body_words)} {make_text(60, -doc_id)}",
        )

    def replace_words(*positions: int) -> list[str]:
        return [
            f"new{len(positions)}" if n in positions else word
            for n, word in enumerate(passage)
        ]

    rows = [
        make_row(1, passage),
        make_row(2, replace_words(30, 85)),
        make_row(3, replace_words(*range(0, 120, 12))),
        make_row(4, passage[:49]),
        make_row(5, [word.replace("a", "A") for word in passage[30:80]]),
        make_row(6, words(60, "twice") * 2),
    ]
    expected = [
        make_row(doc_id, []) if doc_id in (2, 5) else (doc_id, text)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(remove_repeated_passages(frame(spark, rows))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_near_duplicates_when_all_their_phrases_occur_in_earlier_documents(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(substring_dedup, "_BLOCK_BYTES", block_bytes, raising=False)
    texts, duplicate_ids = [], []
    for n in range(150):
        # Synthetic data: a passage's phrases in separate documents, the full passage, and a copy with one word edited.
        passage = words(60, f"passage {n}")
        edited = (
            passage[:30]
            + [["changed"], [], [passage[30], "added"]][n % 3]
            + passage[31:]
        )
        for part, body_words in enumerate(
            [
                *(passage[start : start + 15] for start in range(0, 56, 10)),
                passage,
                edited,
            ]
        ):
            texts.append(
                " ".join(
                    [
                        make_text(40, (n, part, "before")),
                        *body_words,
                        make_text(40, (n, part, "after")),
                    ]
                )
            )
        duplicate_ids.append(len(texts) - 1)
    spans_df = with_repeated_spans(frame(spark, enumerate(texts)).repartition(3))
    actual = {
        (doc_id, word_index)
        for doc_id, text, spans in collect_sorted_rows(spans_df)
        for word_index in get_word_indices_in_spans(text, spans)
    }
    expected = {
        (doc_id, word_index)
        for doc_id in duplicate_ids
        for word_index in find_near_duplicate_words(texts[doc_id], texts[doc_id - 1])
    }
    print(f"recall: {len(actual)} of {len(expected)} words")
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_passage_edited_near_boundary_is_fully_matched_without_surrounding_text(spark):
    texts, expected = [], []
    for position in (1, 2, 3, 4, 47, 48, 49, 50):
        for edit_type in range(3):
            # Synthetic data: a passage and a copy with one word substituted, deleted or inserted.
            passage = words(52, (position, edit_type))
            edited = (
                passage[:position]
                + [["changed"], [], ["added", passage[position]]][edit_type]
                + passage[position + 1 :]
            )
            for body_words in (passage, edited):
                texts.append(
                    " ".join(
                        [
                            make_text(40, (len(texts), "before")),
                            *body_words,
                            make_text(40, (len(texts), "after")),
                        ]
                    )
                )
            expected += [set(), set(range(40, 40 + len(edited)))]
    result_rows = collect_sorted_rows(
        with_repeated_spans(frame(spark, enumerate(texts)))
    )
    assert [
        doc_id
        for doc_id, text, spans in result_rows
        if get_word_indices_in_spans(text, spans) != expected[doc_id]
    ] == []


def near_copies(count: int, rate: float = 0.04) -> list[str]:
    """Generate copies of a synthetic passage with random word substitutions, deletions and insertions."""
    rng = random.Random(1)
    passage = words(75, "passage")
    noise_words = words(8, "others")

    def maybe_edit(word: str) -> list[str]:
        edits = [[rng.choice(noise_words)], [], [word, rng.choice(noise_words)]]
        return rng.choice(edits) if rng.random() < rate else [word]

    return [
        " ".join(token for word in passage for token in maybe_edit(word))
        for _ in range(count)
    ]


def edited_tables(cells: int) -> list[str]:
    """Generate a synthetic table and a copy with two of every 25 cells changed."""
    table = [f"cell {n}" if n % 25 == 12 else f"cell{n}" for n in range(cells)]
    return [
        " | ".join(table),
        " | ".join(f"new{n}" if n % 25 < 2 else cell for n, cell in enumerate(table)),
    ]


def find_similar_runs(
    texts: list[str],
    passage_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> list[int]:
    doc_words = Words(pa.array(texts))
    matcher = resemblance.PassageMatcher(
        doc_words, passage_words, shingle_words, similarity
    )
    return matcher.in_earlier(
        doc_words.runs(passage_words),
        np.zeros(len(texts), np.int64),
        np.arange(len(texts)),
    ).tolist()


@pytest.mark.parametrize("texts", [near_copies, edited_tables])
def test_comparisons_scale_linearly_when_many_passages_share_boundary_words(
    monkeypatch, texts
):
    comparison_counts = []
    original_similar = resemblance.PassageMatcher._similar

    def similar_spy(self, query_passages, candidate_starts, widths):
        comparison_counts.append(len(query_passages))
        return original_similar(self, query_passages, candidate_starts, widths)

    monkeypatch.setattr(resemblance.PassageMatcher, "_similar", similar_spy)
    for size in (500, 2000):
        comparison_counts.clear()
        find_similar_runs(texts(size))
        assert sum(comparison_counts) < 3 * sum(
            len(text.split()) for text in texts(size)
        )


@pytest.mark.parametrize(
    "search", [(50, 5, 0.8), (20, 3, 0.6), (12, 2, 0.75), (12, 3, 1.0)]
)
def test_rare_shingle_index_does_not_change_matches(monkeypatch, search):
    rng = random.Random(2)
    repetitive_texts = [" ".join(rng.choices("abc", k=70)) for _ in range(20)]
    for texts in (
        near_copies(200),
        near_copies(100, 0.1),
        edited_tables(150),
        repetitive_texts,
    ):
        monkeypatch.setattr(resemblance, "_PLAIN_STRETCH", 1 << 40)
        expected = find_similar_runs(texts, *search)
        for index_threshold in (0, 2):
            monkeypatch.setattr(resemblance, "_PLAIN_STRETCH", index_threshold)
            assert find_similar_runs(texts, *search) == expected


def test_handles_edge_case_rows(spark):
    long_text = make_text(40_000, "long")
    repetitive_text = "echo " * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (4, f"{long_text} tail"),
        (4, f"{long_text} tail"),
        (5, long_text),
    ]
    rows += [
        (6, repetitive_text),
        (7, f"é {repetitive_text}"),
        (8, "short"),
        (8, f"head {make_text(60, 'long')}"),
    ]
    docs_df = frame(
        spark,
        [(*row, -1) for row in rows],
        "doc_id BIGINT, text STRING, n_chars BIGINT",
    )
    docs_df = with_clashing_columns(docs_df).repartition(2)
    deduplicated_df = remove_repeated_passages(docs_df).cache()
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id < 8 OR doc_id IS NULL"),
        "doc_id",
        "length(text)",
        "n_chars",
    ) == [
        (2, 0, -1),
        (3, len(long_text), -1),
        (3, len(long_text), -1),
        (4, 5, 5),
        (4, 5, 5),
        (6, len(repetitive_text), -1),
        (7, 3, 3),
        (1, None, -1),
        (None, len(long_text), -1),
    ]
    assert ("short",) in collect_sorted_rows(
        deduplicated_df.filter("doc_id = 8"), "text"
    )
    assert_clashing_columns_kept(deduplicated_df, docs_df)
    deduplicated_df.unpersist()


def test_deduplicated_texts_query_removes_all_exact_duplicates_with_few_extra_matches(
    spark, data_dir
):
    corpus_dir = str(data_dir / "sf0.01")
    texts = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    exact_duplicate_indices = find_exact_duplicate_words(texts)
    num_extra_docs = 0
    for doc_id, text, _, removed_bytes, spans in collect_sorted_rows(
        queries.deduplicated_texts(spark, corpus_dir)
    ):
        removed_indices = get_word_indices_in_spans(texts[doc_id], spans)
        assert removed_indices >= exact_duplicate_indices[doc_id]
        assert len(text.encode()) + removed_bytes == len(texts[doc_id].encode())
        num_extra_docs += bool(removed_indices) and not exact_duplicate_indices[doc_id]
    assert num_extra_docs < 0.02 * len(texts)
