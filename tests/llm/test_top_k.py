"""Tests that compare ball-tree top-k search with a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillbook.llm import queries
from fillbook.llm.ball_tree import NO_SCORE, BallTree
from fillbook.llm.top_k import quantize, top_inner_products
from tests.llm.support import assert_matches_corpus_sql, frame, with_clashing_columns
from tests.support.compare import collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
def test_ball_tree_returns_exact_scores_and_breaks_ties_by_id(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (400, 3))
    ids = rng.permutation(400) - 100
    scores, top_ids = BallTree(ids, vectors, leaf_rows=8).search(
        vectors[:40], 4, np.full(40, NO_SCORE), ids[:40]
    )
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids[:40].tolist(), 4
    )
    assert list(zip(top_ids.ravel(), scores.ravel())) == [row[2:] for row in expected]


def test_ball_tree_prunes_clustered_vectors_and_score_threshold_improves_pruning():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 16)).repeat(100, axis=0) + rng.integers(
        -5, 5, (4000, 16)
    )
    baseline_tree, threshold_tree = (
        BallTree(np.arange(4000), vectors, leaf_rows=32) for _ in range(2)
    )
    scores, ids = baseline_tree.search(vectors[::50], 5, np.full(80, NO_SCORE))
    assert np.array_equal(
        threshold_tree.search(vectors[::50], 5, scores[:, -1])[1], ids
    )
    assert threshold_tree.pairs_scored < baseline_tree.pairs_scored < 0.5 * 80 * 4000


def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(1).integers(-4, 4, (300, 5)).tolist()
    vectors = {
        n: [3, 3, 3, 3, 3] if n % 3 == 0 else vector
        for n, vector in enumerate(random_vectors)
    }
    vectors_df = frame(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 25"), vectors_df, 5, shard_rows=20, block_rows=10
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, list(range(25)), 5
    )


def test_handles_duplicate_invalid_and_empty_inputs(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (None, [1.0]),
        (4, None),
        (5, [None, 1.0]),
    ]
    rows += [(6, [float("nan")]), (7, [float("-inf")]), (8, [3e38]), (9, [1e9])]
    df = with_clashing_columns(
        frame(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )
    df = df.withColumn("vector", quantize(F.col("embedding")))
    valid = {1: [128, -1], 2: [256], 3: []}
    assert collect_sorted_rows(top_inner_products(df, df, 5)) == brute_force_top_k(
        valid, list(valid), 5
    )
    assert collect_sorted_rows(top_inner_products(df, df.limit(0), 5)) == []


def test_nearest_vectors_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    assert_matches_corpus_sql(
        queries.nearest_vectors(spark, str(corpus_dir)), "nearest_vectors", corpus_dir
    )
