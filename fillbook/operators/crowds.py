"""Count overlaps within dense clusters of similar sets without producing a row per pair.

Thousands of near-duplicate sets generate millions of pairs. Each cluster is therefore split into
*tiles* of bounded size, and a task compares two tiles by multiplying their token incidence matrices.
It returns one row per set: its overlap count in that tile pair, and one set it is connected to.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.operators.components import connected_components
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.ordered import get_block_rows, ordered_groups, running_sum
from fillbook.runtime import materialize

DENSE_LINKS_SCHEMA = "id bigint, links bigint, connected_to bigint"

_MAX_SETS_PER_TILE = 1024
# Tile capacity in tokens is the block row limit times this factor, since a token is only a single number.
_TOKENS_PER_ROW = 20
_TOKENS_PER_PRODUCT = 4096


class Tiling(NamedTuple):
    """The ``tile`` assigned to each set ``id``, and the tile ``pairs`` (``low``, ``high``) to compare."""

    tiles: DataFrame
    pairs: DataFrame

    def uncovered(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) that are not covered by any tile pair."""
        with_tiles = candidates
        for side in ("a", "b"):
            with_tiles = join_skewed(
                with_tiles,
                self.tiles.selectExpr(f"id AS {side}", f"tile AS {side}_tile"),
                [side],
                "left",
            )
        ordered_pairs = with_tiles.selectExpr(
            "a",
            "b",
            "if(a_tile < b_tile, a_tile, b_tile) AS low",
            "if(a_tile < b_tile, b_tile, a_tile) AS high",
        )
        return join_skewed(
            ordered_pairs, self.pairs, ["low", "high"], "left_anti"
        ).select("a", "b")


def tile_dense_sets(signatures: DataFrame) -> Tiling:
    """Assign sets to tiles so that any two sets sharing a signature are covered by a tile pair.

    ``signatures`` has a set's ``id`` and ``size`` for each frequent ``signature``, plus that signature's set count
    (``holders``) and lowest set id (``first_holder``). It is read three times. No tile mixes unrelated clusters.
    """
    clusters = connected_components(
        materialize(signatures.selectExpr("id AS a", "first_holder AS b").distinct())
    )
    sets = signatures.groupBy("id", "size").agg(
        F.expr("max(struct(holders, signature)) AS commonest")
    )
    capacity = _TOKENS_PER_ROW * get_block_rows(signatures.sparkSession)
    tiles = materialize_lookup(
        ordered_groups(
            sets.join(clusters.withColumnRenamed("node", "id"), "id"),
            ["component"],
            ["commonest", "id"],
        )
        .running(
            filled=running_sum(
                F.expr(f"greatest(size, {capacity // _MAX_SETS_PER_TILE})")
            )
        )
        .rows()
        .selectExpr("id", f"struct(component, filled div {capacity} AS number) AS tile")
    )
    pairs = (
        join_skewed(signatures, tiles, ["id"])
        .groupBy("signature")
        .agg(F.expr("sort_array(collect_set(tile)) AS tiles"))
        .select("tiles")
        .distinct()
        .selectExpr("tiles", "posexplode(tiles) AS (place, high)")
        .selectExpr("explode(slice(tiles, 1, place + 1)) AS low", "high")
        .distinct()
    )
    return Tiling(tiles, materialize_lookup(pairs))


def find_dense_links(tokens: DataFrame, tiling: Tiling) -> DataFrame:
    """Return a ``DENSE_LINKS_SCHEMA`` row for each tile pair and each set with an overlap in it.

    ``tokens`` has one integer ``token`` per row, with its set's ``id``, the number of shared tokens
    ``needed`` to overlap that set, and the number of ``sets`` that the set represents.
    """

    def count_shared_tokens(*tiles: pa.Table) -> np.ndarray:
        flat_tokens = [pc.list_flatten(tile["tokens"]).to_numpy() for tile in tiles]
        row_indices = [
            np.repeat(np.arange(len(tile)), pc.list_value_length(tile["tokens"]))
            for tile in tiles
        ]
        common_tokens = np.intersect1d(*flat_tokens)
        shared_counts = np.zeros([len(tile) for tile in tiles])
        for chunk in np.array_split(
            common_tokens, len(common_tokens) // _TOKENS_PER_PRODUCT + 1
        ):
            left, right = matrices = [
                np.zeros((len(tile), len(chunk)), np.float32) for tile in tiles
            ]
            for matrix, tile_tokens, tile_rows in zip(
                matrices, flat_tokens, row_indices
            ):
                in_chunk = np.isin(tile_tokens, chunk)
                matrix[
                    tile_rows[in_chunk], np.searchsorted(chunk, tile_tokens[in_chunk])
                ] = 1
            shared_counts += left @ right.T
        return shared_counts

    def label_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label each row and column with the lowest row index in its connected component, or -1 if it has no edges."""
        row_labels, column_labels = (np.full(count, -1) for count in adjacency.shape)
        for root in np.flatnonzero(adjacency.any(axis=1)):
            rows = [root] if row_labels[root] < 0 else []
            while len(rows):
                row_labels[rows] = root
                columns = adjacency[rows].any(axis=0) & (column_labels < 0)
                column_labels[columns] = root
                rows = np.flatnonzero(
                    adjacency[:, columns].any(axis=1) & (row_labels < 0)
                )
        return row_labels, column_labels

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        left = tile_pair.filter(pc.field("is_low"))
        right = tile_pair.filter(~pc.field("is_low"))
        a, b = (
            {name: tile[name].to_numpy() for name in ("id", "needed", "sets")}
            for tile in (left, right)
        )
        adjacency = count_shared_tokens(left, right) >= np.maximum.outer(
            a["needed"], b["needed"]
        )
        if tile_pair["low"][0] == tile_pair["high"][0]:
            adjacency &= np.less.outer(a["id"], b["id"])
        result = {
            "id": np.concatenate([a["id"], b["id"]]),
            "links": np.concatenate([adjacency @ b["sets"], a["sets"] @ adjacency]),
            "connected_to": a["id"][np.concatenate(label_components(adjacency))],
        }
        return pa.table(result).filter(pc.field("links") > 0)

    sets = (
        join_skewed(tokens, tiling.tiles, ["id"])
        .groupBy("tile", F.col("id").cast("bigint").alias("id"), "needed", "sets")
        .agg(F.collect_list("token").alias("tokens"))
    )
    pair_sides = tiling.pairs.selectExpr(
        "low", "high", "stack(2, low, true, high, false) AS (tile, is_low)"
    )
    return (
        sets.join(pair_sides, "tile")
        .groupBy("low", "high")
        .applyInArrow(compare_tiles, DENSE_LINKS_SCHEMA)
    )
