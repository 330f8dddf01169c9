"""Queries that run the corpus operators with production settings on the tables stored in a folder.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.llm.boosting import Forest
from fillbook.llm.decontamination import with_overlap
from fillbook.llm.examples import sample_labelled_examples
from fillbook.llm.extraction import extract_main_text
from fillbook.llm.jaccard_join import cluster_near_duplicates
from fillbook.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    build_pack_manifest,
    pack_chunks,
)
from fillbook.llm.pretokens import read_tokenizer
from fillbook.llm.quality import quality_score, train_quality_model
from fillbook.llm.sharding import assign_shards
from fillbook.llm.spans import remove_spans
from fillbook.llm.substring_dedup import with_repeated_spans
from fillbook.llm.token_counts import count_tokens
from fillbook.llm.top_k import quantize, top_inner_products
from fillbook.llm.toxicity import (
    CATEGORY_CUES,
    toxicity_scores,
    train_classifier_chain,
    with_cue_categories,
)
from fillbook.sources.tables import table_path

SHARDS = 256
TOXICITY_EXAMPLES = 30_000
MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
PAD_ID = 0
QUERY_STRIDE = 50
NEIGHBOURS = 5


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table using its stored schema."""
    return spark.read.parquet(table_path(folder, table_name))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot and a shard based on its id."""
    return assign_shards(
        read_corpus_table(spark, folder, "documents"), ["doc_id"], SHARDS
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, both per category and overall (``score``)."""
    docs = read_corpus_table(spark, folder, "documents")
    examples = sample_labelled_examples(
        docs, _read_training_labels(spark, folder), ["toxic"], TOXICITY_EXAMPLES
    )
    chain = train_classifier_chain(
        with_cue_categories(examples), [*CATEGORY_CUES, "toxic"]
    )
    return docs.select(
        "doc_id", toxicity_scores(chain, F.col("text")).alias("scores")
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("scores.toxic").alias("score"),
        (F.col("scores.toxic") >= MIN_TOXICITY).cast("int").alias("predicted"),
        *(
            F.col("scores")[category].alias(f"{category}_score")
            for category in CATEGORY_CUES
        ),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        read_tokenizer(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_corpus_table(spark, folder, "documents"))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in earlier documents, returning the remaining text and the removed spans."""
    docs = with_repeated_spans(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        remove_spans(F.col("text"), F.col("spans")).alias("text"),
        F.size("spans").cast("long").alias("n_spans"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("removed_bytes"),
        "spans",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, a digest of the matched item ids, and a contamination flag."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_overlap(docs, read_corpus_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "overlap.contaminated",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth id, return the five other embeddings with the highest inner product after quantization."""
    vectors = read_corpus_table(spark, folder, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"))
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, folder, "documents")
    score = quality_score(fit_corpus_quality_model(docs, folder), F.col("text"))
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def fit_corpus_quality_model(docs: DataFrame, folder: str) -> Forest:
    """Train the quality classifier on ``docs`` using the folder's labels, excluding the holdout set."""
    return train_quality_model(docs, _read_training_labels(docs.sparkSession, folder))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs``, with a checksum in place of their token ids."""
    return build_pack_manifest(
        docs, read_tokenizer(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and pack the token ids into padded training sequences."""
    chunks = tokenize_and_chunk(
        docs, read_tokenizer(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return assemble_sequences(
        pack_chunks(chunks, SEQUENCE_TOKENS), SEQUENCE_TOKENS, PAD_ID
    )


def _is_holdout() -> Column:
    """Flag the 25% of document ids whose labels are excluded from training and reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").filter(~_is_holdout())
