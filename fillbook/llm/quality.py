"""Document quality scoring with gradient-boosted trees trained on text statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.batches import (
    Columns,
    unique_column_name,
    low_footprint_conf,
    map_texts,
    text_struct,
)
from fillbook.llm.boosting import GradientBooster, Forest
from fillbook.llm.examples import sample_labelled_examples
from fillbook.llm.text_statistics import compute_text_statistics


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    booster: GradientBooster = GradientBooster(),
) -> Forest:
    """Train a classifier on ``labels`` (doc_id, quality 0/1) using only the text of up to ``max_rows`` documents.

    Features are computed on the executors, and the trees are fitted on the resulting bounded matrix. See
    ``sample_labelled_examples`` for null and duplicate handling. With no examples, the model always predicts 0.5.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], batch["quality"], *_extract_features(batch["text"]).T

    feature_names = list(compute_text_statistics(pa.array([], pa.string())))
    schema = ", ".join(
        [
            "doc_id BIGINT",
            "quality INT",
            *(f"`{name}` DOUBLE" for name in feature_names),
        ]
    )
    with low_footprint_conf(docs.sparkSession):
        examples = sample_labelled_examples(docs, labels, ["quality"], max_rows)
        table = map_texts(examples, featurize, schema).toArrow().sort_by("doc_id")
    return booster.fit(
        np.column_stack([table[name].to_numpy() for name in feature_names]),
        table["quality"].to_numpy(),
    )


def quality_score(model: Forest, text: Column) -> Column:
    """Return the probability that a text is high quality. Scoring is deterministic and treats null as empty."""
    scored = text_struct(
        lambda texts: [model.predict(_extract_features(texts))],
        "score DOUBLE",
        text.cast("string"),
    )
    return scored["score"]


def filter_by_quality(docs: DataFrame, model: Forest, min_score: float) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``. Preserves all columns and requires no shuffle."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, quality_score(model, F.col("text")))
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
