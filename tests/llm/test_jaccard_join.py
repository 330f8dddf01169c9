"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import pytest

from fillbook.llm import queries
from fillbook.llm.chosen_path import ChosenPath
from fillbook.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from fillbook.llm.tiles import screen
from tests.llm.support import (
    assert_clashing_columns_kept,
    assert_matches_corpus_sql,
    frame,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_rows


def brute_force_jaccard_join(texts: list[str]) -> list[tuple[int, int, int]]:
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in (text.lower().split() for text in texts)
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


def apply_edits(base_words: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(base_words)), num_edits),
            words(num_edits, f"edit {seed}"),
        )
    )
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(base_words)
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_on_clusters_chains_duplicates_and_boilerplate(
    spark, count_links
):
    cluster = [apply_edits(words(150, "crowd"), seed % 4, seed) for seed in range(70)]
    chain = [
        " ".join(words(400, "chain")[shift : shift + 150])
        for shift in range(0, 200, 10)
    ]
    boilerplate = [
        f"{make_text(30, 'notice')} {make_text(50, seed)}" for seed in range(40)
    ]
    texts = [*cluster, *chain, *boilerplate, *chain[:3], "a b", "A  b\n", "a b c"]
    random.Random(0).shuffle(texts)
    texts.insert(0, cluster[0])
    clusters_df = cluster_near_duplicates(
        frame(spark, enumerate(texts)),
        recall=0.99999,
        bucket_rows=24,
        count_links=count_links,
    )
    assert collect_sorted_rows(clusters_df.drop("n_rows")) == [
        row[: 2 + count_links] for row in brute_force_jaccard_join(texts)
    ]


def test_counts_dense_cluster_links_exactly_without_pairwise_comparison(spark):
    cluster = [apply_edits(words(300, "crowd"), 1, seed) for seed in range(1500)]
    with patch("fillbook.llm.jaccard_join.screen", wraps=screen) as screen_spy:
        clusters_df = cluster_near_duplicates(
            frame(spark, enumerate(cluster + cluster[:10])), bucket_rows=32
        )
    assert set(collect_sorted_rows(clusters_df, "class_id", "n_links")) == {(0, 1509)}
    assert screen_spy.call_args.args[0].count() < len(cluster)


def test_threshold_is_exact_and_target_recall_is_met_at_threshold(spark):
    # An 84-word prefix has 80 shingles, so its Jaccard similarity is 80/100 with 104 words and 80/101 with 105.
    lengths = [
        (seed, n) for seed in range(600) for n in (84, 104 if seed < 500 else 105)
    ]
    docs_df = frame(
        spark,
        [(doc_id, make_text(n, seed)) for doc_id, (seed, n) in enumerate(lengths)],
    )
    duplicate_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            cluster_near_duplicates(docs_df).filter("class_id != doc_id"), "doc_id"
        )
    ]
    assert len(duplicate_ids) >= 498
    assert max(duplicate_ids) < 1000


def test_recall_decreases_with_depth_and_increases_with_repetitions():
    search = ChosenPath(0.8, 0.999, 1024)
    assert search.recall_after([1]) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=0.002
    )
    assert (
        search.recall_after([6])
        < search.recall_after([2])
        < search.recall_after([2, 6])
        < 1
    )
    assert ChosenPath(1.0, 0.999, 1024).recall_after([9]) == 1
    with pytest.raises(ValueError):
        ChosenPath(0.8, 1.0, 1024)


def test_handles_edge_case_rows(spark, as_if_large):
    long_doc_words = words(60_000, "long")
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "same"),
        (4, "same"),
        (5, "same"),
        (None, "same"),
    ]
    rows += [
        (6, " ".join(long_doc_words)),
        (7, apply_edits(long_doc_words, 20, 0)),
        (8, "one text"),
        (8, "another text"),
    ]
    docs_df = with_clashing_columns(frame(spark, rows))
    assert collect_sorted_rows(cluster_near_duplicates(docs_df)) == [
        (1, 1, 0, 1),
        (2, 2, 0, 1),
        (3, 3, 0, 1),
        (4, 4, 1, 2),
        (5, 4, 1, 1),
        (6, 6, 1, 1),
        (7, 6, 1, 1),
        (8, 8, 0, 2),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
        (8,),
        (None,),
    ]
    assert_clashing_columns_kept(deduplicated_df, docs_df)


def test_near_duplicate_classes_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    assert_matches_corpus_sql(
        queries.near_duplicate_classes(spark, str(corpus_dir)),
        "near_duplicate_classes",
        corpus_dir,
    )
