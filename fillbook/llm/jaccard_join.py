"""Detect near-duplicate documents with a self-join on the Jaccard similarity of word shingles."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import list_array, list_sums, splitmix64
from fillbook.llm.batches import (
    Columns,
    unique_column_name,
    low_footprint_conf,
    map_texts,
    materialize,
)
from fillbook.llm.chosen_path import (
    NUM_MIN_HASHES,
    ChosenPath,
    find_leaves,
    min_hash_tokens,
)
from fillbook.llm.tiles import (
    with_block_counts,
    with_clique_block_counts,
    screen,
    assign_tiles,
    verify,
)
from fillbook.llm.words import Multisets, Words
from fillbook.operators.components import connected_components
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.rows import (
    first_per_key,
    top_per_key,
    union_all,
    with_columns_evaluated_once,
)
from fillbook.runtime import materialize_and_aggregate

# Columns of the 128-bit hash that identifies a shingle set.
_SET_KEY = ["key_high", "key_low"]


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) by linking pairs whose shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per doc_id with ``class_id``, the lowest id in its connected component; ``n_links``, the
    number of other documents directly linked to it; and ``n_rows``, the number of input rows with that id. Every
    link is verified against the full shingle sets. A pair at the threshold is found with probability ``recall``,
    and identical sets are always found.

    Words are split on ASCII whitespace and control characters, and ASCII case is ignored. A text with fewer
    than ``shingle_words`` words is a single shingle; null or blank texts are never linked. Rows with a null id
    are dropped. Rows that share an id count as one document, and if their texts differ, one is chosen
    deterministically. Other columns are ignored, and empty input yields empty output.

    Exact duplicates take linear time because identical sets are merged first. So do near-duplicates in an
    oversized bucket that are within half the maximum distance of its pivot (the lowest id), since they form a
    clique. The remaining members are compared with every member, in ``bucket_rows`` by ``bucket_rows`` tiles.
    If ``count_links`` is false, ``n_links`` is omitted and the shortcut applies up to the full distance.
    """
    search = ChosenPath(threshold, recall, bucket_rows)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).filter("doc_id IS NOT NULL")
    with low_footprint_conf(docs.sparkSession):
        signatures = materialize(
            _min_row_per_key(
                _compute_signatures(texts, shingle_words), ["doc_id"], "n_rows"
            )
        )
        sets = materialize(
            _min_row_per_key(
                signatures.filter("size > 0").drop("n_rows"), _SET_KEY, "copies"
            )
        )
        leaves = find_leaves(sets.select("doc_id", "size", "tokens"), search)
        # Jaccard distance obeys the triangle inequality. The epsilon stops rounding errors from admitting a set just out of range.
        clique_similarity = (1 + threshold) / 2 + 1e-12 if count_links else threshold
        add_shingles = partial(_with_shingles, texts=texts, shingle_words=shingle_words)
        edges = materialize(
            _build_similarity_edges(
                leaves, sets.drop("tokens"), add_shingles, search, clique_similarity
            )
        )
        clusters = materialize_lookup(_assign_set_clusters(sets, edges))
    doc_clusters = join_skewed(signatures, clusters, _SET_KEY, "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0L) AS n_links",
        "n_rows",
    )
    return doc_clusters if count_links else doc_clusters.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the lowest doc_id in each cluster from ``cluster_near_duplicates``.

    All columns are preserved, and rows with a null id are kept.
    """
    duplicates = cluster_near_duplicates(docs, count_links=False, **options).filter(
        "class_id != doc_id OR n_rows > 1"
    )
    duplicates, n_repeated_ids = materialize_and_aggregate(
        duplicates, F.count_if(F.col("class_id") == F.col("doc_id"))
    )
    temp_column = unique_column_name(docs, "listed_id")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            materialize_lookup(ids.select(F.col("doc_id").alias(temp_column))),
            F.col("doc_id") == F.col(temp_column),
            how,
        )

    deduplicated = filter_by_ids(duplicates, "anti")
    if n_repeated_ids:
        repeated_id_rows = filter_by_ids(duplicates.filter("class_id = doc_id"), "semi")
        deduplicated = deduplicated.union(
            top_per_key(repeated_id_rows, ["doc_id"], ["text"], 1, temp_column).drop(
                temp_column
            )
        )
    return deduplicated


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the hash key, size, MinHash tokens and ``sketch`` (one byte per token) of each text's shingle set."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            sets = Words(batch["text"]).shingle_sets(shingle_words)
            tokens = min_hash_tokens(sets)
            token_lists = list_array(
                np.arange(len(batch) + 1) * NUM_MIN_HASHES,
                tokens.view(np.int32).ravel(),
            )
            sketches = list(map(bytes, tokens.astype(np.uint8)))
            yield batch["doc_id"], *_hash_sets(sets), np.diff(
                sets.bounds
            ), token_lists, sketches

    schema = "doc_id BIGINT, key_high BIGINT, key_low BIGINT, size INT, tokens ARRAY<INT>, sketch BINARY"
    return map_texts(texts, compute_batch_signatures, schema)


def _build_similarity_edges(
    leaves: DataFrame,
    sets: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    search: ChosenPath,
    clique_similarity: float,
) -> DataFrame:
    """Return edges from a doc_id to a connected ``root``, each with a partial count of the document's ``links``."""
    is_oversized = F.col("members") > search.bucket_rows
    oversized_leaves = leaves.filter(is_oversized)
    members = with_block_counts(leaves.filter(~is_oversized), search.bucket_rows)
    clique_edges = []
    if not oversized_leaves.isEmpty():
        pivot_assignments = materialize(
            oversized_leaves.groupBy("doc_id")
            .agg(F.min("pivot").alias("pivot"))
            .join(sets, "doc_id")
        )
        cliques = materialize(
            _with_cliques(pivot_assignments, add_shingles, clique_similarity)
        )
        oversized_leaves = oversized_leaves.join(materialize_lookup(cliques), "doc_id")
        members = members.union(
            with_clique_block_counts(oversized_leaves, search.bucket_rows)
        )
        clique_sizes = (
            cliques.filter("clique IS NOT NULL")
            .groupBy("clique")
            .agg(F.sum("copies").alias("total"))
        )
        clique_members = join_skewed(
            cliques, materialize_lookup(clique_sizes), ["clique"]
        ).filter("total > copies")
        clique_edges.append(
            clique_members.selectExpr(
                "doc_id", "clique AS root", "total - copies AS links"
            )
        )
    candidates = materialize(screen(assign_tiles(members, sets), search))
    return union_all([verify(add_shingles(candidates), search), *clique_edges])


def _with_cliques(
    pivot_assignments: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    min_similarity: float,
) -> DataFrame:
    """Return each set's size, copies and ``clique``: its ``pivot`` if their similarity reaches ``min_similarity``, else null."""
    pivot_assignments = materialize(add_shingles(pivot_assignments))
    pivots = pivot_assignments.filter("doc_id = pivot").selectExpr(
        "pivot", "shingles AS theirs"
    )
    pairs = join_skewed(
        pivot_assignments, materialize_lookup(pivots), ["pivot"], "left"
    )
    pairs = with_columns_evaluated_once(
        pairs, shared=F.array_size(F.array_intersect("shingles", "theirs"))
    )
    is_similar = (
        F.expr("shared / (size + array_size(theirs) - shared)") >= min_similarity
    )
    return pairs.select(
        "doc_id", "size", "copies", F.when(is_similar, F.col("pivot")).alias("clique")
    )


def _with_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the full shingle sets to ``members``, recomputing them from the text for those documents only."""

    def compute_batch_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = Words(batch["text"]).shingle_sets(shingle_words)
            yield batch["doc_id"], *_hash_sets(sets), list_array(
                sets.bounds, sets.values.view(np.int64)
            )

    member_texts = texts.join(
        materialize_lookup(members.select("doc_id").distinct()), "doc_id", "semi"
    )
    shingles = map_texts(
        member_texts,
        compute_batch_shingles,
        "doc_id BIGINT, key_high BIGINT, key_low BIGINT, shingles ARRAY<BIGINT>",
    )
    join_keys = ["doc_id", *_SET_KEY]
    return members.join(first_per_key(shingles, join_keys, ["doc_id"]), join_keys)


def _hash_sets(sets: Multisets) -> list[np.ndarray]:
    hashes = splitmix64(sets.values)
    return [
        list_sums(values, sets.bounds).view(np.int64)
        for values in (hashes, splitmix64(hashes))
    ]


def _min_row_per_key(df: DataFrame, keys: list[str], count_column: str) -> DataFrame:
    """Return the minimum row for each key, with the key's row count in ``count_column``."""
    min_row = F.min(F.struct(*(name for name in df.columns if name not in keys)))
    return (
        df.groupBy(*keys)
        .agg(min_row.alias("least"), F.count("*").alias(count_column))
        .select(*keys, "least.*", count_column)
    )


def _assign_set_clusters(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the cluster id and link count shared by each shingle set's documents, omitting sets with no links."""
    components = connected_components(
        edges.selectExpr("doc_id AS a", "root AS b").filter("a != b")
    )
    cluster_ids = materialize_lookup(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    clusters = join_skewed(components, cluster_ids, ["component"], "left").selectExpr(
        "node AS doc_id", "class_id"
    )
    link_counts = (
        edges.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(clusters, "doc_id")
    )
    return (
        sets.join(materialize_lookup(link_counts), "doc_id", "left")
        .selectExpr(
            *_SET_KEY,
            "coalesce(class_id, doc_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
