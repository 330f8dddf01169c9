"""Shard assignment with Maglev hashing (Eisenbud et al., NSDI 2016). Rows are processed entirely in the JVM."""

import hashlib
import heapq
from collections.abc import Iterator, Mapping, Sequence
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest allowed table size (a prime), about 16 MB when broadcast.
MAX_SLOTS = 1_048_573


def build_slot_table(
    shards: int | Mapping[int, float], slots: int = 65_537
) -> list[int]:
    """Build the slot-to-shard lookup table. ``shards`` is a shard count or a mapping of shard id to weight.

    Each shard has a slot preference order that depends only on its id. Shards take turns claiming their
    most preferred free slot, with turns proportional to weight. Equally weighted shards therefore differ
    by at most one slot, and adding or removing a shard reassigns few slots among the others.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(weights) <= slots or min(weights.values()) <= 0:
        raise ValueError("need from 1 to `slots` shards, all of positive weight")

    preferences = {shard: _iter_preferred_slots(shard, slots) for shard in weights}
    turn_heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    slot_to_shard: dict[int, int] = {}
    while len(slot_to_shard) < slots:
        _, shard, turn = turn_heap[0]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
        heapq.heapreplace(turn_heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    shards: int | Mapping[int, float],
    slots: int = 65_537,
) -> DataFrame:
    """Add ``slot`` (a hash of ``keys``) and the ``shard`` that owns that slot, without a shuffle.

    All rows and columns are preserved; existing ``slot`` and ``shard`` columns are replaced. Rows with equal
    keys, including nulls, go to the same shard, so choose high-cardinality keys. Empty input gives empty output.
    """
    lookup_df = _slot_table_to_df(df.sparkSession, build_slot_table(shards, slots))
    hashed_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    ).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Adaptive query execution splits a large shard across multiple tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _iter_preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. The slot count is prime, so any stride visits them all."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def _slot_table_to_df(spark: SparkSession, slot_table: list[int]) -> DataFrame:
    """Build the lookup DataFrame from a single literal; using Python rows would require Python on the executors."""
    shard_ids = F.split(F.lit(",".join(map(str, slot_table))), ",")
    lookup_df = spark.range(1, numPartitions=1).select(
        F.posexplode(shard_ids).alias("slot", "shard")
    )
    return lookup_df.withColumn("shard", F.col("shard").cast("int"))
