"""All-pairs comparison within Chosen Path leaves, using tiles of bounded size instead of a row per pair.

A leaf is partitioned into blocks, and a tile compares two blocks, or one block with itself. A pair that
shares several leaves is assigned to the one with the lowest path, so it is compared and counted once. Sets
in the same *clique* are already known to be in the same cluster and are never compared.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import (
    counts_to_bounds,
    chunks,
    list_sums,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from fillbook.llm.batches import Columns, map_groups, to_numpy_columns, to_utf8_buffer
from fillbook.llm.chosen_path import NUM_MIN_HASHES, ChosenPath
from fillbook.operators.joins import join_skewed, materialize_lookup

_BLOCK_SHINGLES = 500_000
_PAIR_BATCH_SIZE = 100_000
_MEMBER_COLUMNS = ("doc_id", "path", "blocks", "clique", "inner", "inner_blocks")
_TILE_KEYS = ("path", "low", "high")


def with_block_counts(leaves: DataFrame, block_rows: int) -> DataFrame:
    """Add ``blocks``, the leaf's block count, to each leaf member."""
    with_defaults = leaves.selectExpr(
        "*", "bigint(NULL) AS clique", "false AS inner", "0L AS inner_blocks"
    )
    return with_defaults.withColumn(
        "blocks", _required_block_count(F.col("members"), F.col("weight"), block_rows)
    ).select(*_MEMBER_COLUMNS)


def with_clique_block_counts(leaves: DataFrame, block_rows: int) -> DataFrame:
    """Like ``with_block_counts``, for members with a ``size`` and a ``clique`` (null if not in a clique).

    A leaf's lowest clique is flagged ``inner`` and gets its own ``inner_blocks``, never compared with each other.
    """
    min_cliques = materialize_lookup(
        leaves.groupBy("path").agg(F.min("clique").alias("lowest"))
    )
    flagged = join_skewed(leaves, min_cliques, ["path"]).selectExpr(
        "*", "(clique = lowest) <=> true AS inner"
    )

    def count_blocks(condition: Column) -> Column:
        return _required_block_count(
            F.count_if(condition),
            F.sum(F.when(condition, F.col("size")).otherwise(0)),
            block_rows,
        )

    is_inner = F.col("inner")
    block_counts = flagged.groupBy("path").agg(
        count_blocks(~is_inner).alias("blocks"),
        count_blocks(is_inner).alias("inner_blocks"),
    )
    return join_skewed(flagged, materialize_lookup(block_counts), ["path"]).select(
        *_MEMBER_COLUMNS
    )


def assign_tiles(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Explode each set into one row per tile, with its ``side`` in that tile and its ``earlier`` leaf paths."""
    leaves_per_set = leaves.groupBy("doc_id").agg(
        F.expr("collect_list(struct(path, blocks, inner, inner_blocks)) AS leaves"),
        F.expr("coalesce(max(clique), doc_id) AS clique"),
    )
    own_block_expr = "if(inner, blocks + pmod(xxhash64(doc_id), inner_blocks), pmod(xxhash64(doc_id), blocks)) AS own"
    return (
        leaves_per_set.join(sets, "doc_id")
        .selectExpr("*", "inline(filter(leaves, leaf -> leaf.blocks > 0))")
        .selectExpr(
            "*", own_block_expr, "filter(leaves.path, other -> other < path) AS earlier"
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, blocks - 1 + if(inner, 0, inner_blocks))) AS other",
        )
        .selectExpr(
            "*",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "int(sign(own - other)) AS side",
        )
        .drop("leaves", "blocks", "inner", "inner_blocks", "own", "other")
    )


def screen(members: DataFrame, search: ChosenPath) -> DataFrame:
    """Keep the members that have a candidate match in their tile, based on the size and sketch filters."""

    def filter_candidates(batch: pa.RecordBatch) -> Columns:
        return batch.take(
            np.unique(np.concatenate(_find_candidate_pairs(batch, search)))
        ).columns

    return map_groups(
        members,
        _TILE_KEYS,
        filter_candidates,
        members.schema.toNullable().toDDL(),
        ["side"],
    )


def verify(members: DataFrame, search: ChosenPath) -> DataFrame:
    """Verify candidate pairs by the exact Jaccard similarity of their ``shingles``.

    Returns one row per tile and matched member, with the number of documents it matches (``links``)
    and the ``root`` of its connected component within that tile.
    """

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        doc_ids, sizes, copies = to_numpy_columns(batch, "doc_id", "size", "copies")
        left, right = _find_candidate_pairs(batch, search)
        overlap = _count_shared_shingles(batch, left, right)
        is_similar = (
            overlap / (sizes[left] + sizes[right] - overlap) >= search.threshold
        )
        left, right = left[is_similar], right[is_similar]
        link_counts = np.bincount(left, copies[right], len(doc_ids)) + np.bincount(
            right, copies[left], len(doc_ids)
        )
        linked_idx = np.flatnonzero(link_counts)
        nodes, node_idx = np.unique(doc_ids, return_inverse=True)
        roots = nodes[
            _find_component_roots(len(nodes), node_idx[left], node_idx[right])
        ]
        return (
            doc_ids[linked_idx],
            roots[node_idx[linked_idx]],
            link_counts[linked_idx].astype(np.int64),
        )

    return map_groups(
        members,
        _TILE_KEYS,
        verify_batch,
        "doc_id BIGINT, root BIGINT, links BIGINT",
        ["side"],
    )


def _required_block_count(
    members: Column, n_shingles: Column, block_rows: int
) -> Column:
    """Return the number of blocks needed to bound both the set count and the shingle count per block."""
    return F.ceil(
        F.greatest(members / block_rows, F.least(n_shingles / _BLOCK_SHINGLES, members))
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, search: ChosenPath
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs to compare within each tile, ordered by left index."""
    sides, sizes, cliques = to_numpy_columns(batch, "side", "size", "clique")
    tile_bounds = run_bounds(*to_numpy_columns(batch, *_TILE_KEYS))
    tile_end = np.repeat(tile_bounds[1:], np.diff(tile_bounds))
    high_side_counts = np.repeat(
        list_sums(sides > 0, tile_bounds), np.diff(tile_bounds)
    )
    pair_counts = np.select(
        [sides == 0, sides < 0],
        [tile_end - np.arange(len(batch)) - 1, high_side_counts],
    )
    sketches = np.frombuffer(to_utf8_buffer(batch["sketch"])[0], np.uint8).reshape(
        -1, NUM_MIN_HASHES
    )
    earlier_paths = _encode_and_pad(batch["earlier"])
    min_agreement = search.least_agreement

    candidates = []
    for chunk in chunks(pair_counts, _PAIR_BATCH_SIZE):
        counts = pair_counts[chunk]
        pairs = np.stack(
            [
                chunk.start + parent_indices(counts),
                concat_ranges(tile_end[chunk] - counts, counts),
            ]
        ).astype(np.int32)
        pairs = pairs[:, cliques[pairs[0]] != cliques[pairs[1]]]
        pairs = pairs[
            :, sizes[pairs].min(axis=0) / sizes[pairs].max(axis=0) >= search.threshold
        ]
        pairs = pairs[
            :,
            (sketches[pairs[0]] == sketches[pairs[1]]).sum(axis=1, dtype=np.uint8)
            >= min_agreement,
        ]
        for paths in earlier_paths.T:
            pair_idx = np.flatnonzero(paths[pairs[0]] >= 0)
            left, right = pairs[:, pair_idx]
            pairs = np.delete(
                pairs,
                pair_idx[(earlier_paths[right] == paths[left, None]).any(axis=1)],
                axis=1,
            )
        candidates.append(pairs)
    left, right = np.concatenate(candidates, axis=1)
    return left, right


def _encode_and_pad(lists: pa.ListArray) -> np.ndarray:
    """Dictionary-encode lists into a matrix of zero-based codes, one row per list, padded with -1."""
    counts = lists.value_lengths().to_numpy()
    codes = np.full((len(lists), counts.max()), -1, np.int32)
    codes[parent_indices(counts), concat_ranges(0, counts)] = (
        lists.flatten().dictionary_encode().indices.to_numpy()
    )
    return codes


def _count_shared_shingles(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of shingle sets."""
    (sizes,) = to_numpy_columns(batch, "size")
    shingles = batch["shingles"].flatten().to_numpy()
    bounds = counts_to_bounds(sizes)
    tile_bounds = run_bounds(*to_numpy_columns(batch, *_TILE_KEYS))
    overlap = np.zeros(len(left), np.int64)
    for (row_start, row_end), (pair_start, pair_end) in zip(
        pairwise(tile_bounds), pairwise(np.searchsorted(left, tile_bounds))
    ):
        bitsets = _build_bitsets(
            shingles[bounds[row_start] : bounds[row_end]], sizes[row_start:row_end]
        )
        step = 1 + _PAIR_BATCH_SIZE // bitsets.shape[1]
        for start in range(pair_start, pair_end, step):
            chunk = slice(start, min(start + step, pair_end))
            overlap[chunk] = np.bitwise_count(
                bitsets[left[chunk] - row_start] & bitsets[right[chunk] - row_start]
            ).sum(axis=1)
    return overlap


def _build_bitsets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per shingle that occurs in at least two sets."""
    _, codes, set_counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = set_counts > 1
    keep_mask = is_shared[codes]
    bit_idx = (np.cumsum(is_shared) - 1)[codes[keep_mask]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    word_idx = parent_indices(sizes)[keep_mask] * bitsets.shape[1] + bit_idx // 64
    np.add.at(
        bitsets.reshape(-1), word_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    )
    return bitsets


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
