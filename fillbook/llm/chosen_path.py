"""Recursive partitioning for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

A set's tokens are its ``NUM_MIN_HASHES`` min-hashes; the fraction two sets share estimates their Jaccard
similarity. Each bucket samples 1/threshold token positions on average and has one child per token at those
positions. A pair at the threshold therefore collides in one child on average, while dissimilar pairs separate quickly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import splitmix64
from fillbook.llm.batches import materialize
from fillbook.llm.words import Multisets
from fillbook.operators.joins import join_skewed
from fillbook.operators.rows import union_all

NUM_MIN_HASHES = 64

# Depth assumed when choosing the initial number of runs. More runs are added if the recursion goes deeper.
_TYPICAL_DEPTH = 4
# A bucket is dense once its mean similarity reaches this fraction of the threshold. Splitting would only duplicate it.
_DENSE_BUCKET_SIMILARITY = 0.85
# Fraction of the false negative budget allocated to the min-hash prefilter.
_SCREEN_SHARE = 0.1


def min_hash_tokens(sets: Multisets) -> np.ndarray:
    """Compute ``NUM_MIN_HASHES`` 32-bit min-hashes for each set. Empty sets get all zeros."""
    non_empty = np.flatnonzero(np.diff(sets.bounds))
    values = sets.values.astype(np.uint32)
    starts = sets.bounds[non_empty]
    multipliers = (
        splitmix64(np.arange(1, NUM_MIN_HASHES + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    tokens = np.zeros((len(sets.bounds) - 1, NUM_MIN_HASHES), np.uint32)
    for position, multiplier in enumerate(multipliers):
        tokens[non_empty, position] = np.minimum.reduceat(values * multiplier, starts)
    return tokens


@dataclass(frozen=True)
class ChosenPath:
    """Search parameters: a pair at or above ``threshold`` shares a leaf with probability at least ``recall``."""

    threshold: float
    recall: float
    bucket_rows: int

    def __post_init__(self) -> None:
        if not (
            0.3 <= self.threshold <= 1
            and 0 < self.recall <= 1 - 1e-9
            and self.bucket_rows > 1
        ):
            raise ValueError(
                "need a threshold from 0.3 to 1, a recall between 0 and 1, and buckets of several rows"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of tokens a candidate pair must share to qualify for exact comparison."""
        return int(
            np.searchsorted(
                self._agreement_odds().cumsum(), _SCREEN_SHARE * (1 - self.recall)
            )
        )

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the recall at the threshold after runs of the given depths, including prefilter losses."""
        similarity = np.arange(NUM_MIN_HASHES + 1) / NUM_MIN_HASHES
        n_samples, extra_prob = divmod(1 / self.threshold, 1)
        survival = [np.ones(NUM_MIN_HASHES + 1)]
        for _ in range(max(depths)):
            miss_prob = 1 - similarity * survival[-1]
            survival.append(
                1 - miss_prob**n_samples * (1 - extra_prob + extra_prob * miss_prob)
            )
        collision_prob = 1 - np.prod([1 - survival[depth] for depth in depths], axis=0)
        return float(
            (self._agreement_odds() * collision_prob)[self.least_agreement :].sum()
        )

    def _agreement_odds(self) -> np.ndarray:
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                comb(NUM_MIN_HASHES, n) * p**n * q ** (NUM_MIN_HASHES - n)
                for n in range(NUM_MIN_HASHES + 1)
            ],
            float,
        )


def find_leaves(signatures: DataFrame, params: ChosenPath) -> DataFrame:
    """Partition ``signatures`` (doc_id, size, tokens) into leaves, repeating until the target recall is reached.

    Returns doc_id and ``path`` for the members of each leaf of size two or more, with the leaf's ``members``
    count and total ``weight``. A leaf has at most ``bucket_rows`` members unless it is a dense bucket, in
    which case ``pivot`` is its minimum id.
    """
    levels: list[DataFrame] = []
    depths: list[int] = []
    while not depths or params.recall_after(depths) < params.recall:
        depth = max([_TYPICAL_DEPTH, *depths])
        n_runs = next(
            n
            for n in count(1)
            if params.recall_after(depths + [depth] * n) >= params.recall
        )
        new_levels = _split_to_leaves(
            signatures, params, range(len(depths), len(depths) + n_runs)
        )
        levels += new_levels
        depths += [len(new_levels)] * n_runs
    return union_all(levels)


def _split_to_leaves(
    signatures: DataFrame, params: ChosenPath, runs: range
) -> list[DataFrame]:
    """Return the leaves at each depth. All runs are processed together, one level per job."""
    frontier = signatures.withColumn("path", F.explode(F.lit(list(runs))))
    levels: list[DataFrame] = []
    while True:
        children = frontier.withColumn(
            "path", F.explode(_child_paths(params.threshold))
        ).filter("path IS NOT NULL")
        # Skip the similarity estimate on the first level, where nearly all buckets are too small to justify it.
        is_dense = (
            _mean_similarity() >= _DENSE_BUCKET_SIMILARITY * params.threshold
            if levels
            else F.lit(False)
        )
        buckets = children.groupBy("path").agg(
            F.count("*").alias("members"),
            F.sum("size").alias("weight"),
            F.when(is_dense, F.min("doc_id")).alias("pivot"),
            ((F.count("*") > params.bucket_rows) & ~is_dense).alias("splits"),
        )
        assigned = materialize(
            join_skewed(
                children.select("doc_id", "path"),
                buckets.filter("members > 1"),
                ["path"],
            )
        )
        levels.append(assigned.filter("NOT splits").drop("splits"))
        if assigned.filter("splits").isEmpty():
            return levels
        frontier = (
            assigned.filter("splits")
            .select("doc_id", "path")
            .join(signatures, "doc_id")
        )


def _child_paths(threshold: float) -> Column:
    """Return a set's child bucket paths. The parent path seeds how many positions are sampled, and which."""
    n_samples, extra_prob = divmod(1 / threshold, 1)
    paths = [
        f"xxhash64(path, {n}, tokens[int(pmod(xxhash64(path, {n}), {NUM_MIN_HASHES}))])"
        for n in range(int(n_samples) + 1)
    ]
    paths[-1] = (
        f"if(pmod(xxhash64(path), 1000000) < {extra_prob * 1e6}, {paths[-1]}, NULL)"
    )
    return F.expr(f"array({', '.join(paths)})")


def _mean_similarity() -> Column:
    """Return an aggregate that estimates a bucket's mean similarity from the bias of its tokens' lowest bits."""
    return (
        F.expr(
            " + ".join(
                f"pow(2 * sum(tokens[{n}] & 1) / count(*) - 1, 2)"
                for n in range(NUM_MIN_HASHES)
            )
        )
        / NUM_MIN_HASHES
    )
