"""Tests for text containing invalid UTF-8, as found in crawled pages that declare the wrong encoding."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.llm.decontamination import with_overlap
from fillbook.llm.extraction import extract_main_text
from fillbook.llm.jaccard_join import cluster_near_duplicates
from fillbook.llm.packing import tokenize_and_chunk
from fillbook.llm.pretokens import read_tokenizer
from fillbook.llm.substring_dedup import remove_repeated_passages
from fillbook.llm.token_counts import count_tokens
from tests.llm.support import frame, make_text
from tests.llm.test_tokens import BYTES, WORDS, encode_with_reference
from tests.support.compare import collect_sorted_rows

# Synthetic text, deliberately corrupted with a Latin-1 byte and a truncated multibyte character.
INVALID_UTF8_BYTES = b"caf\xe9 " + make_text(60, "broken").encode() + b" \xe8\xaa"
REPAIRED_TEXT = INVALID_UTF8_BYTES.decode(errors="replace")


@pytest.fixture
def docs(spark) -> DataFrame:
    binary_docs = frame(
        spark,
        [(1, INVALID_UTF8_BYTES), (2, INVALID_UTF8_BYTES)],
        "doc_id BIGINT, text BINARY",
    )
    return binary_docs.withColumn("text", F.col("text").cast("string"))


def test_invalid_utf8_is_tokenized_as_replacement_character(docs):
    counts = count_tokens(docs, read_tokenizer(BYTES))
    assert collect_sorted_rows(counts) == [
        (n, len(INVALID_UTF8_BYTES), len(encode_with_reference(BYTES, REPAIRED_TEXT)))
        for n in (1, 2)
    ]
    chunks = tokenize_and_chunk(docs, read_tokenizer(WORDS), 4096, 2)
    assert collect_sorted_rows(chunks, "doc_id", "length") == [
        (n, len(encode_with_reference(WORDS, REPAIRED_TEXT)) + 1) for n in (1, 2)
    ]


def test_invalid_utf8_is_extracted_as_replacement_character(docs):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'//example.org' AS url", "text AS html"
    )
    assert (
        collect_sorted_rows(extract_main_text(pages), "text") == [(REPAIRED_TEXT,)] * 2
    )


def test_detects_duplicates_and_benchmark_overlap_with_invalid_utf8(docs):
    assert collect_sorted_rows(cluster_near_duplicates(docs), "doc_id", "class_id") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(remove_repeated_passages(docs), "doc_id") == [(1,)]
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    assert (
        collect_sorted_rows(with_overlap(docs, benchmark), "overlap.n_hit")
        == [(62,)] * 2
    )
