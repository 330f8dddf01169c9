"""Toxicity category scoring with a classifier chain (Read et al., 2011) of linear models."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import KeyIndex, list_array, parent_indices
from fillbook.llm.batches import (
    Columns,
    low_footprint_conf,
    map_texts,
    to_numpy_columns,
    text_struct,
)
from fillbook.llm.linear import SparseColumn, fit_logistic, compute_margins, sigmoid
from fillbook.llm.words import ALPHANUMERIC, Words
from fillbook.runtime import materialize

# Common English keywords per category, used to derive category labels from a binary toxicity label.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("die", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

# Terms are whole words plus prefixes of these byte lengths, a language-independent substitute for stemming.
_PREFIX_SIZES = (3, 4, 5, 6, 7, 8)
_MAX_CANDIDATE_TERMS = 100_000
_MAX_MODEL_TERMS = 1_000
# Minimum G statistic for a term to be selected. About 1 in 10,000 terms reaches it by chance.
_MIN_EVIDENCE = 15.0
# Log-scaled term frequency of three occurrences. Even a common term can be discriminative at this frequency.
_FREQUENT_TERM_STRENGTH = 2.0


class ClassifierChain(NamedTuple):
    """One linear model per category, using term frequencies, text length and earlier models' probabilities."""

    categories: tuple[str, ...]
    terms: KeyIndex
    weights: list[np.ndarray]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability of each category for each text."""
        words = Words(texts, ALPHANUMERIC)
        rows, term_ids, term_freqs = _compute_term_frequencies(words, self.terms)
        dense_features = _base_features(words.counts)
        for weights in self.weights:
            term_margins = np.bincount(
                rows, term_freqs * weights[len(dense_features) + term_ids], len(texts)
            )
            dense_features.append(
                sigmoid(
                    term_margins
                    + sum(
                        weight * values
                        for weight, values in zip(weights, dense_features)
                    )
                )
            )
        return dense_features[-len(self.weights) :]


def with_cue_categories(
    examples: DataFrame,
    label_col: str = "toxic",
    cues: Mapping[str, Sequence[str]] = CATEGORY_CUES,
) -> DataFrame:
    """Add a 0/1 column per category: 1 where ``label_col`` is 1 and the text contains one of its cue words."""
    words = F.when(F.col(label_col) == 1, F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    matches = {
        name: F.arrays_overlap(words, F.lit(list(cue_words)))
        for name, cue_words in cues.items()
    }
    return examples.withColumns(
        {name: F.when(has_cue, 1).otherwise(0) for name, has_cue in matches.items()}
    )


def train_classifier_chain(
    examples: DataFrame, categories: Sequence[str], n_folds: int = 3
) -> ClassifierChain:
    """Fit the 0/1 columns ``categories``, in order, on the bounded sample from ``sample_labelled_examples``.

    Later models train on the out-of-fold probabilities of earlier ones, so their weights reflect how
    well those predictions generalize. Feature selection also runs within each training split. Terms
    are counted on the executors, and per-example features are collected only for the selected ones.
    A category with no positives scores near 0, and with no examples every category scores 0.5.
    Null labels are treated as 0, examples are not deduplicated, and other columns are ignored.
    """
    labels = F.array(
        *(F.coalesce(F.col(name).cast("int"), F.lit(0)) for name in categories)
    ).alias("labels")
    examples = examples.select("doc_id", "text", labels).withColumns(
        {
            "fold": F.pmod(F.hash("doc_id"), F.lit(n_folds)),
            "positive": F.array_max("labels"),
        }
    )
    with low_footprint_conf(examples.sparkSession):
        examples = materialize(examples)
        candidates = _select_candidate_terms(examples.filter("positive = 1"))
        counts = _compute_document_frequencies(examples, candidates, n_folds)
        # One term mask per held-out fold, followed by one for the full training set.
        term_masks = [
            _discriminative_term_mask(split)
            for split in (*(counts.sum(axis=0) - counts), counts.sum(axis=0))
        ]
        selected = np.any(term_masks, axis=0)
        vocabulary = KeyIndex(candidates.keys[selected])
        table = _extract_term_lists(examples, vocabulary).toArrow().sort_by("doc_id")

    term_columns = _build_term_columns(
        table["terms"].combine_chunks(), len(vocabulary.keys)
    )
    fold_ids = table["fold"].to_numpy()
    dense_features = _base_features(table["n_words"].to_numpy())
    models = []
    for target in (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
        .T
    ):
        features = [*map(SparseColumn.dense, dense_features), *term_columns]
        out_of_fold = np.zeros(len(target))
        for fold, mask in enumerate(term_masks):
            weights = _fit_weights(
                features,
                np.append(np.ones(len(dense_features), bool), mask[selected]),
                target,
                fold_ids != fold,
            )
            out_of_fold[fold_ids == fold] = sigmoid(
                compute_margins(features, weights, len(target))
            )[fold_ids == fold]
        models.append(weights)
        dense_features.append(out_of_fold)
    return ClassifierChain(tuple(categories), vocabulary, models)


def toxicity_scores(chain: ClassifierChain, text: Column) -> Column:
    """Return a struct column of per-category probabilities for the whole text. Null is scored as empty text.

    Identical texts get identical scores. Rows and other columns are unaffected.
    """
    return text_struct(
        chain.predict,
        ", ".join(f"`{name}` DOUBLE" for name in chain.categories),
        text.cast("string"),
    )


def _base_features(n_words: np.ndarray) -> list[np.ndarray]:
    """Return the intercept and log-length features. Length matters because long texts match more terms by chance."""
    return [np.ones(len(n_words)), np.log1p(n_words / 500)]


def _iter_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield words.texts, words.hashes
    for size in _PREFIX_SIZES:
        word_indices, hashes = words.prefixes(size)
        yield words.texts[word_indices], hashes


def _compute_term_frequencies(
    words: Words, vocabulary: KeyIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and log2(1 + count) of each distinct (text, term) pair, in sorted order."""
    pairs = []
    for text_indices, hashes in _iter_terms(words):
        matched, term_ids = vocabulary.hits(hashes)
        pairs.append(text_indices[matched] << 32 | term_ids)
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, np.log2(1 + counts)


def _select_candidate_terms(positives: DataFrame) -> KeyIndex:
    """Return the most frequent terms in the positive examples."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes = np.concatenate(
                [
                    hashes
                    for _, hashes in _iter_terms(Words(batch["text"], ALPHANUMERIC))
                ]
            )
            yield np.unique_counts(hashes.view(np.int64))

    totals = (
        map_texts(positives.select("text"), count_terms, "term BIGINT, n BIGINT")
        .groupBy("term")
        .agg(F.expr("sum(n) n"))
    )
    top_terms = (
        totals.filter("n > 1").orderBy(F.desc("n"), "term").limit(_MAX_CANDIDATE_TERMS)
    )
    return KeyIndex(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _compute_document_frequencies(
    examples: DataFrame, vocabulary: KeyIndex, n_folds: int
) -> np.ndarray:
    """Count examples by fold and class: those containing each term, those containing it frequently, then the total."""
    n_terms = len(vocabulary.keys)
    shape = (n_folds, 2, 2 * n_terms + 1)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(np.prod(shape), np.int64)
        for batch in batches:
            offsets = (
                np.ravel_multi_index(
                    to_numpy_columns(batch, "fold", "positive"), shape[:2]
                )
                * shape[2]
            )
            rows, term_ids, term_freqs = _compute_term_frequencies(
                Words(batch["text"], ALPHANUMERIC), vocabulary
            )
            cells = offsets[rows] + term_ids
            np.add.at(
                counts,
                np.concatenate(
                    [
                        cells,
                        cells[term_freqs >= _FREQUENT_TERM_STRENGTH] + n_terms,
                        offsets + 2 * n_terms,
                    ]
                ),
                1,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_texts(examples, count_documents, "cell INT, n BIGINT")
        .groupBy("cell")
        .agg(F.expr("int(sum(n)) n"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), np.prod(shape)
    ).reshape(shape)


def _discriminative_term_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the terms most significantly overrepresented in the positive class, using a G-test."""
    doc_freqs = counts[:, :-1]
    class_totals = counts[:, -1:]
    observed = np.stack([doc_freqs, class_totals - doc_freqs])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_totals / max(class_totals.sum(), 1)
    )
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    g_statistic[doc_freqs[1] <= expected[0, 1]] = 0
    g_statistic[np.argsort(-g_statistic, kind="stable")[_MAX_MODEL_TERMS:]] = 0
    return np.logical_or(*np.split(g_statistic >= _MIN_EVIDENCE, 2))


def _extract_term_lists(examples: DataFrame, vocabulary: KeyIndex) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(batch["text"], ALPHANUMERIC)
            rows, *entries = _compute_term_frequencies(words, vocabulary)
            entries = pa.StructArray.from_arrays(entries, ["term", "strength"])
            term_lists = list_array(
                np.searchsorted(rows, np.arange(len(batch) + 1)), entries
            )
            yield batch["doc_id"], batch["fold"], batch[
                "labels"
            ], words.counts, term_lists

    schema = "doc_id BIGINT, fold INT, labels ARRAY<INT>, n_words INT, terms ARRAY<STRUCT<term: INT, strength: DOUBLE>>"
    return map_texts(examples, extract_features, schema)


def _build_term_columns(term_lists: pa.ListArray, n_terms: int) -> list[SparseColumn]:
    term_ids, term_freqs = (
        field.to_numpy() for field in term_lists.flatten().flatten()
    )
    order = np.argsort(term_ids, kind="stable")
    rows, term_freqs = (
        parent_indices(term_lists.value_lengths().to_numpy())[order],
        term_freqs[order],
    )
    bounds = np.searchsorted(term_ids[order], np.arange(n_terms + 1))
    return [
        SparseColumn(rows[start:stop], term_freqs[start:stop])
        for start, stop in pairwise(bounds)
    ]


def _fit_weights(
    features: list[SparseColumn],
    feature_mask: np.ndarray,
    target: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Fit a weight per feature on the ``train_mask`` rows. Features outside ``feature_mask`` get weight 0."""
    weights = np.zeros(len(features))
    weights[feature_mask] = fit_logistic(
        [features[index].within(train_mask) for index in np.flatnonzero(feature_mask)],
        target,
    )
    return weights
