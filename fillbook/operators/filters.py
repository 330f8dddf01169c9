"""Bloom filters that keep non-matching rows out of a shuffle, even when the keys are too many to broadcast."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    get_broadcast_threshold,
    join_skewed,
    materialize_and_check_lookup,
)
from fillbook.operators.rows import first_per_key, union_all
from fillbook.runtime import materialize, materialize_and_aggregate

# A key sets one bit in each word of its block. Hash bits at these offsets select the bit; lower bits select the block.
_WORD_SHIFTS = (40, 46, 52, 58)
_BLOCK_BYTES = 8 * (len(_WORD_SHIFTS) + 2)
_KEYS_PER_BLOCK = 16
# An input that would fit in a broadcast at this row width is too small to benefit from a filter.
_WIDE_ROW_BYTES = 1024


class KeyBloomFilter:
    """A null-safe Bloom filter of the keys that occur ``at_least`` times or more in ``keys_df``.

    There are no false negatives and few false positives, and rows with the same key get the same result. The
    filter always fits in a broadcast: if the keys exceed its capacity, the false positive rate increases.
    """

    def __init__(self, keys_df: DataFrame, at_least: int = 1) -> None:
        spark = keys_df.sparkSession
        hash_sql = f"xxhash64({', '.join(f'try_cast(`{name}` AS {dtype})' for name, dtype in keys_df.dtypes)})"
        hashes = keys_df.selectExpr(f"{hash_sql} AS _hash")
        if at_least > 1:
            hashes = hashes.groupBy("_hash").count().filter(F.col("count") >= at_least)
        hashes, num_hashes = materialize_and_aggregate(hashes)
        num_blocks = max(
            1,
            min(
                num_hashes // _KEYS_PER_BLOCK,
                get_broadcast_threshold(spark) // _BLOCK_BYTES,
            ),
        )

        words = [
            F.expr(f"bit_or({_bit_mask_sql('_hash', shift)}) AS _word{shift}")
            for shift in _WORD_SHIFTS
        ]
        table = materialize(
            hashes.groupBy(F.expr(f"{_block('_hash', num_blocks)} AS _block")).agg(
                *words
            )
        )
        self._table = table.coalesce(spark.sparkContext.defaultParallelism).hint(
            "broadcast"
        )
        bit_checks = (
            f"(_word{shift} & {_bit_mask_sql(hash_sql, shift)}) != 0"
            for shift in _WORD_SHIFTS
        )
        self._passes = " AND ".join(
            [f"_block = {_block(hash_sql, num_blocks)}", *bit_checks]
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(self._table, F.expr(self._passes), "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._table, F.expr(self._passes), "left_anti")


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` has too few rows to justify the jobs needed to build a :class:`KeyBloomFilter`."""
    max_rows = (
        min(get_broadcast_threshold(df.sparkSession), DEFAULT_BROADCAST_BYTES)
        // _WIDE_ROW_BYTES
    )
    return df.limit(max_rows + 1).count() <= max_rows


def make_key_filter(
    keys_df: DataFrame, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to ``keys_df`` while shuffling very few non-matching rows.

    If ``exact`` is false, no rows are shuffled, but the result may include a few false positives.
    """
    keys_df, is_small = materialize_and_check_lookup(keys_df)
    bloom_filter = None if is_small else KeyBloomFilter(keys_df)
    if bloom_filter and not exact:
        return bloom_filter.passing
    return lambda df: join_skewed(
        bloom_filter.passing(df) if bloom_filter else df,
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def sparse_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join optimized for a low match rate. Very few unmatched rows are shuffled.

    ``left`` may be read twice, so it must be deterministic.
    """
    right, is_small = materialize_and_check_lookup(right)
    if is_small:
        return join_skewed(left, right, keys, "left")
    bloom_filter = KeyBloomFilter(right.select(*keys))
    return union_all(
        [
            join_skewed(bloom_filter.passing(left), right, keys, "left"),
            bloom_filter.failing(left),
        ]
    )


def drop_sparse_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    condition: Column | str = "true",
    reused: bool = False,
) -> DataFrame:
    """Deduplicate the rows matching ``condition``, keeping the first row per key.

    Optimized for rare duplicates: very few rows with a unique key are shuffled. ``df`` is read eagerly for its
    keys and twice for the result, so it must be deterministic. If the result will be ``reused``, duplicate keys
    are ranked and materialized up front, so that each use reads ``df`` only once.
    """
    if is_small_input(df):
        return first_per_key(df.filter(condition), keys, order_by)
    duplicate_filter = KeyBloomFilter(df.filter(condition).select(*keys), at_least=2)
    deduped = first_per_key(
        duplicate_filter.passing(df).filter(condition), keys, order_by
    )
    return (
        duplicate_filter.failing(df)
        .filter(condition)
        .unionByName(materialize(deduped) if reused else deduped)
    )


def _block(hash_sql: str, num_blocks: int) -> str:
    return f"({hash_sql} & {(1 << _WORD_SHIFTS[0]) - 1}L) % {num_blocks}"


def _bit_mask_sql(hash_sql: str, shift: int) -> str:
    return f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
