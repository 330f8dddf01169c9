"""Equi-joins that handle null keys, data skew and tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from fillbook.runtime import materialize_and_aggregate

BROADCAST_BYTES_CONF = "spark.fillbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    return _join(
        left, right, keys, " AND ".join(f"{key} <=> _right_{key}" for key in keys), how
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality when the left side may be skewed.

    Adaptive query execution splits a hot key only if no operator before or after the join shares the
    join's partitioning. An aggregate or window on the same keys would, sending that key's rows through
    a single task in both. Joining on a struct of the keys prevents the join's shuffle from being shared.
    """
    right_keys = ", ".join(f"_right_{key} AS {key}" for key in keys)
    return _join(
        left, right, keys, f"struct({', '.join(keys)}) = struct({right_keys})", how
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the right side of a join and add a broadcast hint only if its estimated size is small enough."""
    return materialize_and_check_lookup(df)[0]


def materialize_and_check_lookup(df: DataFrame) -> tuple[DataFrame, bool]:
    """Like :func:`materialize_lookup`, but also return whether the table is small enough to broadcast."""
    materialized, size_bytes = materialize_and_aggregate(
        df, F.sum(_estimate_row_bytes(df))
    )
    if size_bytes > get_broadcast_threshold(df.sparkSession):
        return materialized.hint("merge"), False
    return (
        materialized.coalesce(df.sparkSession.sparkContext.defaultParallelism).hint(
            "broadcast"
        ),
        True,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: str, how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    lengths = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    ]
    return F.expr(" + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *lengths]))
