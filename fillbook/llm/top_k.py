"""Exact top-k search by inner product over sharded ball trees."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import parent_indices, concat_ranges
from fillbook.llm.ball_tree import NO_SCORE, BallTree
from fillbook.llm.batches import low_footprint_conf
from fillbook.operators.rows import (
    first_per_key,
    empty_df,
    top_per_key,
    with_columns_evaluated_once,
)
from fillbook.runtime import materialize, materialize_and_aggregate

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
# The cumulative number of searched shards grows by this factor with each wave.
_WAVE_GROWTH = 8


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, non-finite or too large for a BIGINT."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` candidates per query: query_id, 1-based ``rank``, vec_id and the exact integer ``score``.

    Both inputs need a vec_id and an integer ``vector``; other columns are ignored. Ties go to the smaller
    vec_id, and a query gets all candidates if there are fewer than ``k``. Shorter vectors are zero-padded.
    A row is dropped if its id, its vector or any component is null, or if its squared norm is at least
    2^62, since scores could then overflow. Rows are deduplicated by id, keeping the vector that sorts first.
    If either input is empty, so is the result.

    A task searches one shard of candidates for one block of queries, so neither input is broadcast. Shards
    are searched in waves of increasing size. Each query's current k-th best score is the threshold for the
    next wave, where it prunes the trees and filters out worse matches before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    top_matches = empty_df(spark, f"{_MATCH_SCHEMA}, rank INT")
    with low_footprint_conf(spark):
        candidates, n_shards = _partition_by_id(candidates, "shard", shard_rows)
        queries, n_blocks = _partition_by_id(queries, "block", block_rows)
        n_searched = 0
        while n_blocks and n_searched < n_shards:
            first_shard, last_shard = (
                n_searched,
                min(max(1, n_searched * _WAVE_GROWTH), n_shards) - 1,
            )
            thresholds = top_matches.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            wave_queries = queries.join(thresholds, "vec_id", "left").withColumn(
                "shard", _explode_range(first_shard, last_shard)
            )
            wave_candidates = candidates.filter(
                F.col("shard").between(first_shard, last_shard)
            ).withColumn("block", _explode_range(0, n_blocks - 1))
            tiles = wave_queries.groupBy("shard", "block").cogroup(
                wave_candidates.groupBy("shard", "block")
            )
            matches = tiles.applyInArrow(
                _make_tile_search(k, exclude_self), _MATCH_SCHEMA
            ).union(top_matches.drop("rank"))
            top_matches = materialize(
                top_per_key(
                    matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
                )
            )
            n_searched = last_shard + 1
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _partition_by_id(
    df: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Hash valid, deduplicated rows by id into partitions of about ``partition_rows``. Returns (df, partition count)."""
    df = with_columns_evaluated_once(
        df.select(F.col("vec_id").cast("long"), "vector"),
        vector=F.col("vector").cast("array<long>"),
    )
    valid_df = df.filter(
        "vec_id IS NOT NULL AND aggregate(vector, 0D, (total, x) -> total + pow(x, 2)) < pow(2, 62)"
    )
    df, n_rows = materialize_and_aggregate(
        first_per_key(valid_df, ["vec_id"], ["vector"])
    )
    n_partitions = ceil(n_rows / partition_rows)
    return (
        df.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(max(n_partitions, 1))).cast("int"),
        ),
        n_partitions,
    )


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _make_tile_search(
    k: int, exclude_self: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (len(queries) and len(candidates)):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
            )
        query_ids = queries["vec_id"].to_numpy()
        thresholds = queries["floor"].fill_null(NO_SCORE).to_numpy()
        vectors = _to_matrix(
            pa.concat_arrays([*queries["vector"].chunks, *candidates["vector"].chunks])
        )
        tree = BallTree(candidates["vec_id"].to_numpy(), vectors[len(queries) :])
        scores, ids = tree.search(
            vectors[: len(queries)], k, thresholds, query_ids if exclude_self else None
        )
        is_match = scores != NO_SCORE
        return pa.table(
            {
                "query_id": query_ids[is_match.nonzero()[0]],
                "vec_id": ids[is_match],
                "score": scores[is_match],
            }
        )

    return search_tile


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
