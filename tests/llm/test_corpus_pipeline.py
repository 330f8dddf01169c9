"""End-to-end tests for the corpus pipeline, and empty-input tests for every corpus query."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fillbook.llm import queries
from fillbook.llm.packing import ID_TYPE
from fillbook.sinks.tables import VersionedTable
from tests.llm.support import (
    assert_clashing_columns_kept,
    frame,
    make_text,
    with_clashing_columns,
)
from tests.llm.test_tokens import WORDS, encode_with_reference
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def empty_tables(data_dir, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: make_text(200 + n, n) for n in range(40)}
    low_quality_texts = {100 + n: "$$$ !!! " * (8 * (n // 4)) for n in range(40)}
    passage = make_text(70, 3)
    benchmark_item = make_text(20, "item")
    injected_texts = {
        200: clean_texts[1],
        201: f"{clean_texts[2]} more",
        202: f"{make_text(150, 202)} {passage}",
        203: f"{make_text(200, 203)} {benchmark_item}",
        204: f"{make_text(900, 204)} {benchmark_item}",
        205: None,
    }
    tables = {
        "documents": frame(
            spark,
            [
                *(clean_texts | low_quality_texts | injected_texts).items(),
                (5, clean_texts[5]),
                (None, make_text(210, "no id")),
            ],
        ),
        "labels": frame(
            spark,
            [(n, int(n in clean_texts)) for n in clean_texts | low_quality_texts],
            "doc_id BIGINT, quality INT",
        ),
        "benchmark": frame(spark, [(1, benchmark_item)], "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(str(tmp_path / f"{name}.parquet"))

    expected_texts = clean_texts | {
        202: make_text(150, 202),
        204: make_text(900, 204),
        None: make_text(210, "no id"),
    }
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(collect_sorted_rows(token_counts_df)) == {
        doc_id: len(encode_with_reference(WORDS, text)) + 1
        for doc_id, text in expected_texts.items()
    }


def test_run_resumes_from_stage_whose_write_failed(spark, tmp_path):
    docs_df = with_clashing_columns(
        frame(spark, [(1, "one"), (2, "two"), (3, "three")])
    ).withColumn("part", F.lit(7))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    started_stages = []

    def make_filter_stage(
        name: str, condition: str
    ) -> tuple[str, corpus_pipeline.Stage]:
        def stage(spark, df, input_dir):
            started_stages.append(name)
            return df.filter(condition)

        return name, stage

    def run_pipeline(last_condition: str):
        stages = [
            make_filter_stage("first", "doc_id > 1"),
            make_filter_stage("last", last_condition),
        ]
        return corpus_pipeline.run_stages(
            spark, str(tmp_path), str(tmp_path / "output"), stages
        )

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline("assert_true(doc_id < 3, 'stopped on purpose') IS NULL")
    result_df = run_pipeline("doc_id < 3")
    assert started_stages == ["first", "last", "last"]
    assert collect_sorted_rows(result_df, "doc_id", "text", "part") == [(2, "two", 7)]
    assert_clashing_columns_kept(result_df, docs_df)


def test_training_set_contains_token_ids_of_cleaned_documents(spark, tmp_path):
    cleaned_texts = {1: make_text(40, 1), 2: make_text(90, 2), 3: None}
    output_dir = str(tmp_path / "output")
    frame(spark, [(9, "rejected")]).write.parquet(str(tmp_path / "documents.parquet"))
    for name, _ in corpus_pipeline.STAGES[:-1]:
        VersionedTable(spark, f"{output_dir}/{name}").publish(
            frame(spark, cleaned_texts.items())
        )

    token_ids_by_doc = {}
    for row in corpus_pipeline.build_training_set(
        spark, str(tmp_path), output_dir
    ).collect():
        *chunks, padding = np.split(
            np.frombuffer(row.ids, ID_TYPE), [*row.offsets[1:], row.length]
        )
        assert set(padding) <= {queries.PAD_ID}
        token_ids_by_doc |= zip(row.doc_ids, map(np.ndarray.tolist, chunks))
    assert token_ids_by_doc == {
        n: [*encode_with_reference(WORDS, text or ""), queries.END_ID]
        for n, text in cleaned_texts.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicate_classes,
        queries.document_shards,
        queries.document_toxicity,
        queries.page_texts,
        queries.document_tokens,
        queries.packed_documents,
        queries.deduplicated_texts,
        queries.benchmark_overlap,
        queries.nearest_vectors,
        queries.document_quality,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
