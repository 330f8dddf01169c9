"""Tests for the quality and toxicity classifiers, evaluated on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fillbook.llm import queries
from fillbook.llm.boosting import GradientBooster
from fillbook.llm.examples import sample_labelled_examples
from fillbook.llm.linear import SparseColumn, fit_logistic, sigmoid
from fillbook.llm.quality import filter_by_quality, quality_score, train_quality_model
from fillbook.llm.text_statistics import compute_text_statistics
from fillbook.llm.toxicity import (
    toxicity_scores,
    train_classifier_chain,
    with_cue_categories,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    frame,
    make_text,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["Go on.\nGo on.\n$5 é", None, ""]))
    first_row = {name: values[0] for name, values in stats.items()}
    assert (first_row["bytes"], first_row["words"], first_row["lines"]) == (19, 6, 3)
    assert (
        first_row["upper_case_share"],
        first_row["symbol_share"],
        first_row["non_ascii_share"],
    ) == (2 / 19, 1 / 19, 2 / 19)
    assert (
        first_row["repeated_lines"],
        first_row["finished_lines"],
        first_row["top_word"],
    ) == (1 / 3, 2 / 3, 2 / 6)
    assert not any(values[1:].any() for values in stats.values())


def test_boosting_learns_circular_boundary_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (np.hypot(features[:, 0], features[:, 1]) > 1.2).astype(int)
    model = GradientBooster().fit(features[:3000], labels[:3000])
    scores = model.predict(features[3000:])
    assert np.mean((scores > 0.5) == labels[3000:]) > 0.96

    def traverse_tree(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 15:
            return model.leaf[tree, node - 15]
        return traverse_tree(
            tree,
            row,
            2 * node
            + (
                2 if row[model.feature[tree, node]] > model.threshold[tree, node] else 1
            ),
        )

    expected_logits = [
        model.base + sum(traverse_tree(tree, row) for tree in range(60))
        for row in features[3000:3020]
    ]
    assert scores[:20] == pytest.approx(sigmoid(np.array(expected_logits)))


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [np.ones(20_000), rng.normal(size=20_000), rng.random(20_000) < 0.2]
    )
    labels = rng.random(20_000) < sigmoid(features @ [-1.0, 2.0, 1.5])
    weights = fit_logistic(
        [SparseColumn.dense(column) for column in features.T], labels.astype(int)
    )
    assert weights == pytest.approx([-1.0, 2.0, 1.5], abs=0.12)


def test_sampling_respects_limit_and_keeps_one_valid_label_per_example(spark):
    docs = frame(spark, [*((n, "b") for n in range(500)), (1, "a"), (None, "c")])
    edge_case_labels = frame(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (999, 1)], LABELS_SCHEMA
    )
    assert collect_sorted_rows(
        sample_labelled_examples(
            docs, with_clashing_columns(edge_case_labels), ["quality"], 10
        )
    ) == [(1, "a", 1)]
    assert (
        sample_labelled_examples(
            docs,
            frame(spark, [(n, 1) for n in range(500)], LABELS_SCHEMA),
            ["quality"],
            20,
        ).count()
        == 20
    )


def test_quality_filter_keeps_prose_and_preserves_columns(spark):
    texts = [make_text(30 + n, n) if n % 2 else "$$$ " * (n // 6) for n in range(120)]
    model = train_quality_model(
        frame(spark, enumerate(texts)),
        frame(spark, [(n, n % 2) for n in range(120)], LABELS_SCHEMA),
    )
    rows = [
        (1, make_text(300_000, 1)),
        (None, make_text(80, 2)),
        (3, make_text(80, 3)),
        (3, make_text(80, 3)),
    ]
    docs = with_clashing_columns(
        frame(spark, [*rows, (4, "$$$ $$$"), (5, None), (6, "")])
    )
    filtered_docs = filter_by_quality(docs, model, 0.7)
    assert collect_sorted_rows(filtered_docs, "doc_id") == [(1,), (3,), (3,), (None,)]
    assert_clashing_columns_kept(filtered_docs, docs)


def test_scores_default_to_half_without_training_examples(spark):
    docs = frame(spark, [(1, "some text"), (2, None)])
    labels = frame(spark, [], LABELS_SCHEMA)
    chain = train_classifier_chain(
        sample_labelled_examples(docs, labels, ["quality"], 10), ["quality"]
    )
    boosting_score = quality_score(
        train_quality_model(docs, labels), F.col("text")
    ).alias("by_trees")
    chain_score = toxicity_scores(chain, F.col("text"))["quality"].alias("by_chain")
    assert (
        collect_sorted_rows(docs.select(boosting_score, chain_score))
        == [(0.5, 0.5)] * 2
    )


def test_cue_categories_apply_only_to_toxic_texts(spark):
    # The abusive text is synthetic test data.
    rows = [
        (1, "You IDIOT!", 1),
        (2, "take out the trash", 0),
        (3, "idiotic", 1),
        (4, None, 1),
    ]
    categorized_docs = with_cue_categories(
        frame(spark, rows, "doc_id BIGINT, text STRING, toxic INT")
    )
    assert collect_sorted_rows(categorized_docs, "doc_id", "insult", "contempt") == [
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_classifier_chain_learns_word_prefixes_and_uses_earlier_categories(spark):
    # Synthetic abuse: words prefixed with "zork" are rude, words prefixed with "blug" are mean, and both are toxic.
    def make_example(n: int) -> tuple:
        rng = random.Random(n)
        is_rude = rng.random() < 0.2
        is_mean = rng.random() < 0.2
        text = " ".join(
            [
                make_text(20, n),
                *[f"zork{make_text(1, -n)}"] * is_rude,
                *[f"blug{make_text(1, -n)}"] * is_mean,
            ]
        )
        return n, text, int(is_rude), int(is_mean), 0, int(is_rude or is_mean)

    schema = "doc_id BIGINT, text STRING, rude INT, mean INT, unseen INT, toxic INT"
    categories = ["rude", "mean", "unseen", "toxic"]
    chain = train_classifier_chain(
        with_clashing_columns(frame(spark, map(make_example, range(600)), schema)),
        categories,
    )
    assert min(chain.weights[-1][2:4]) > 0.5

    edge_cases = [
        (None, None, 0, 0, 0, 0),
        (1, "", 0, 0, 0, 0),
        (1, f"{make_text(200_000, 0)} zorkab", 1, 0, 0, 1),
    ]
    held_out_docs = frame(
        spark, [*map(make_example, range(600, 800)), *edge_cases], schema
    )
    scored_docs = held_out_docs.withColumn(
        "scores", toxicity_scores(chain, F.col("text"))
    )
    assert (
        scored_docs.filter(
            " OR ".join(f"round(scores.{name}) != {name}" for name in categories)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")],
)
def test_queries_have_high_held_out_recall_for_both_classes(
    spark, data_dir, query, label
):
    corpus_dir = str(data_dir / "sf0.1")
    labelled_predictions = (
        query(spark, corpus_dir)
        .filter("held_out")
        .join(queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id")
    )
    recalls = dict(
        collect_sorted_rows(
            labelled_predictions.groupBy(label).agg(
                F.expr(f"avg(int(predicted = {label}))")
            )
        )
    )
    assert min(recalls[0], recalls[1]) > 0.9
