"""Sample labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.operators.rows import first_per_key
from fillbook.runtime import materialize_and_aggregate


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning doc_id, text and the binary ``label_columns``.

    Labels with a null id or a value other than 0 or 1 are ignored. Duplicate ids resolve to the maximum label
    and the minimum text. ``max_rows`` also limits the number of labels broadcast in the join.
    """
    labels = labels.select(
        F.col("doc_id").cast("long"),
        *(F.col(name).cast("int") for name in label_columns)
    ).dropna()
    for name in label_columns:
        labels = labels.filter(F.col(name).isin(0, 1))
    labels, n_labels = materialize_and_aggregate(
        labels.groupBy("doc_id").agg(
            *(F.max(name).alias(name) for name in label_columns)
        )
    )
    if n_labels > max_rows:
        # Downsample first so that each task does not send `max_rows` rows to the single task that applies the limit.
        hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
        labels = (
            labels.filter(hash_fraction < (2 * max_rows + 100) / n_labels)
            .orderBy(hash_fraction, "doc_id")
            .limit(max_rows)
        )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return first_per_key(
        texts.join(F.broadcast(labels), "doc_id"), ["doc_id"], ["text"]
    )
