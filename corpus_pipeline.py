"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output documents, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, including extra
ones. Every stage accepts empty input, nulls and duplicate rows; see its operator for how they are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fillbook.llm.batches import low_footprint_conf
from fillbook.llm.decontamination import decontaminate
from fillbook.llm.jaccard_join import drop_near_duplicates
from fillbook.llm.quality import filter_by_quality
from fillbook.llm.queries import (
    MIN_QUALITY,
    build_packing_manifest,
    fit_corpus_quality_model,
    read_corpus_table,
    build_training_sequences,
)
from fillbook.llm.substring_dedup import remove_repeated_passages
from fillbook.runtime import build_session, materialize, temporary_folder
from fillbook.sinks.tables import VersionedTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return filter_by_quality(docs, fit_corpus_quality_model(docs, sf_dir), MIN_QUALITY)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Rows with a null ID or no words are retained."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower ID.

    Documents that become blank are dropped; documents that were already blank are retained.
    """
    return remove_repeated_passages(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark text from the rest. Documents with no words are retained."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign its chunks to sequences. Null text produces only the EOS token."""
    return build_packing_manifest(docs)


def pack_with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return one row per sequence with its token IDs."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the cleaned corpus's packing manifest."""
    with temporary_folder(spark, "corpus") as temp_dir:
        return materialize(run_stages(spark, sf_dir, temp_dir, STAGES))


def build_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but save the cleaned documents under ``output_dir`` and return the token ``sequences`` table."""
    return run_stages(
        spark, sf_dir, output_dir, [*STAGES[:-1], ("sequences", pack_with_ids)]
    )


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str,
    stages: Sequence[tuple[str, Stage]],
) -> DataFrame:
    """Run the stages in order, writing each result to ``output_dir/<stage name>`` as input for the next stage.

    Stages with a published table are skipped, so an interrupted run resumes where it stopped. Changing the
    input or settings therefore requires a new ``output_dir``. Existing output is never overwritten or deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with low_footprint_conf(spark):
        for name, stage in stages:
            table = VersionedTable(spark, f"{output_dir}/{name}")
            version = table.find(0) or table.publish(stage(spark, docs, sf_dir))
            docs = spark.read.parquet(version.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for every stage's result; name it again to resume a stopped run",
    )
    options = parser.parse_args()
    build_training_set(build_session(), options.tables, options.output)
