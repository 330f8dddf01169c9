"""Skew-tolerant running aggregates over ordered groups of any size.

A window sends each group to one task, which fails once a single account or instrument holds a
large share of the rows. This module samples the input to find hot groups and split each into blocks
of consecutive rows. Every block is windowed independently, and one summary row per block carries
the state of earlier blocks forward. Any other group is a single block. Sampling only affects load
balancing: the result is the same for any block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fillbook.functions.values import to_column
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.runtime import materialize_and_aggregate

BLOCK_ROWS_CONF = "spark.fillbook.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Block size grows with the input to cap the block count at roughly this value. Boundaries and summaries
# have one entry per block, so they are nearly always small enough to broadcast.
MAX_BLOCKS = 100_000
# Below this many blocks, a plain window over the input is faster than sampling it.
_MIN_BLOCKS = 8
_SAMPLES_PER_BLOCK = 16

_BLOCK_KEYS = ["_group", "_block"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def get_block_rows(spark: SparkSession) -> int:
    """Return the target number of rows per block when splitting a hot group."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed from per-block partial results.

    ``fold`` is the window aggregate function, ``summarize`` aggregates a whole block given the value
    and the sort key, and ``merge`` combines the carry-in from other blocks with a block's local result.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _CUMULATIVE_FRAME

    def before(self) -> WindowAggregate:
        """Return the same aggregate over preceding rows only, excluding the current row."""
        return replace(self, frame=_PRECEDING_FRAME)

    def overall(self) -> WindowAggregate:
        """Return the same aggregate over each row's entire group."""
        return replace(self, merge=F.coalesce, frame=_FULL_FRAME)

    def over_rows(self, window: WindowSpec) -> Column:
        """Compute the aggregate within a single block."""
        return self.fold(self.value).over(window.rowsBetween(*self.frame))

    def over_blocks(self, summary: Column, window: WindowSpec) -> Column:
        """Compute a block's carry-in from the summaries of preceding blocks, or of all blocks for a full frame."""
        return self.fold(summary).over(
            window.rowsBetween(
                *(_FULL_FRAME if self.frame == _FULL_FRAME else _PRECEDING_FRAME)
            )
        )


def running_sum(value: Column | str) -> WindowAggregate:
    """Return the sum up to and including the current row."""
    return WindowAggregate(
        to_column(value),
        fold=F.sum,
        summarize=lambda value, _: F.sum(value),
        merge=lambda carry, local: F.coalesce(carry + local, carry, local),
    )


def running_count_if(condition: Column | str) -> WindowAggregate:
    """Return the number of rows matching ``condition``, up to and including the current row."""
    return running_sum(F.when(to_column(condition), 1).otherwise(0))


def row_number() -> WindowAggregate:
    """Return the 1-based position of each row in its group."""
    return running_sum(F.lit(1))


def group_size() -> WindowAggregate:
    """Return the number of rows in each row's group."""
    return row_number().overall()


def running_min(value: Column | str) -> WindowAggregate:
    """Return the minimum up to and including the current row."""
    return WindowAggregate(
        to_column(value),
        fold=F.min,
        summarize=lambda value, _: F.min(value),
        merge=F.least,
    )


def running_max(value: Column | str) -> WindowAggregate:
    """Return the maximum up to and including the current row."""
    return WindowAggregate(
        to_column(value),
        fold=F.max,
        summarize=lambda value, _: F.max(value),
        merge=F.greatest,
    )


def last_non_null(value: Column | str) -> WindowAggregate:
    """Return the last non-null value up to and including the current row."""
    return WindowAggregate(
        to_column(value),
        fold=lambda value: F.last(value, ignorenulls=True),
        summarize=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        merge=lambda carry, local: F.coalesce(local, carry),
    )


def previous_non_null(value: Column | str) -> WindowAggregate:
    """Return the last non-null value before the current row."""
    return last_non_null(value).before()


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame partitioned into sorted groups. Create one with :func:`ordered_groups`.

    Chained calls share one shuffle and one sort, and may reference columns added by earlier calls.
    """

    frame: DataFrame
    partition: Sequence[str]
    order: Sequence[str]

    @property
    def is_split(self) -> bool:
        """Whether any group was split into blocks."""
        return "_block" in self.partition

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return self.frame.drop(*_BLOCK_KEYS, "_tie")

    def derive(self, **expressions: str) -> OrderedGroups:
        """Add columns from row-level SQL expressions."""
        return replace(
            self,
            frame=self.frame.withColumns(
                {name: F.expr(sql) for name, sql in expressions.items()}
            ),
        )

    def keep(self, *columns: str) -> OrderedGroups:
        """Select only the given columns, plus the partition and sort columns."""
        return replace(
            self,
            frame=self.frame.select(
                *dict.fromkeys([*self.partition, *self.order, *columns])
            ),
        )

    def running(self, **aggregates: WindowAggregate) -> OrderedGroups:
        """Add one column per window aggregate."""
        local_df = self.frame.withColumns(
            {name: agg.over_rows(self._window()) for name, agg in aggregates.items()}
        )
        if not self.is_split:
            return replace(self, frame=local_df)

        sort_key = F.struct(*self.order)
        window = _block_window()
        summaries = (
            _filter_hot_groups(self.frame)
            .groupBy(*_BLOCK_KEYS)
            .agg(
                *(
                    agg.summarize(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_df = summaries.select(
            *_BLOCK_KEYS,
            *(
                agg.over_blocks(F.col(name), window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        merged_cols = {
            name: agg.merge(
                _with_decimal_headroom(carry_df, f"_carried_{name}"),
                _with_decimal_headroom(local_df, name),
            ).cast(local_df.schema[name].dataType)
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            frame=_join_block_summaries(local_df, carry_df)
            .withColumns(merged_cols)
            .select(*local_df.columns),
        )

    def recurrence(self, name: str, scale: Column, shift: Column) -> OrderedGroups:
        """Add a double column for the recurrence ``x = scale * previous x + shift``, starting each group from 0.

        Every block is solved from 0 and tracks in ``_kept`` the coefficient to apply to its carry-in.
        """
        is_first_row = F.row_number().over(self._window()) == 1
        coefficients = {
            "_scale": F.when(is_first_row, 0.0).otherwise(scale),
            name: shift,
            "_kept": F.when(is_first_row, scale).otherwise(0.0),
        }

        def solve_within_blocks(df: DataFrame) -> DataFrame:
            return _solve_linear_recurrence(
                df.withColumns(coefficients),
                [*self.partition, *self.order],
                [name, "_kept"],
            )

        local_df = solve_within_blocks(self.frame)
        if not self.is_split:
            return replace(self, frame=local_df.drop("_kept"))

        sort_key = F.struct(*self.order)
        window = _block_window()
        summaries = (
            solve_within_blocks(_filter_hot_groups(self.frame))
            .groupBy(*_BLOCK_KEYS)
            .agg(
                F.max_by(name, sort_key).alias("_end"),
                F.max_by("_kept", sort_key).alias("_scale"),
            )
            .withColumn(
                "_scale",
                F.when(F.row_number().over(window) == 1, 0.0).otherwise(
                    F.col("_scale")
                ),
            )
        )
        end_values = _solve_linear_recurrence(summaries, _BLOCK_KEYS, ["_end"])
        carry_df = end_values.select(
            *_BLOCK_KEYS, F.lag("_end").over(window).alias("_carried")
        )
        merged_df = _join_block_summaries(local_df, carry_df).withColumn(
            name, F.expr(f"{name} + coalesce(_kept * _carried, 0)")
        )
        return replace(self, frame=merged_df.drop("_kept", "_carried"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> OrderedGroups:
    """Group ``df`` by ``keys`` (null-safe) and sort ascending by ``order_by``; ties are ordered arbitrarily.

    This triggers Spark jobs: the input is materialized and, if large, sampled. The materialized
    ``_tie`` column gives a total order, so a block boundary can fall between tied rows. ``expand``
    turns each materialized row into several that differ in ``order_by``; these are never materialized.
    """
    df, row_count = materialize_and_aggregate(
        df.withColumn("_tie", F.monotonically_increasing_id())
    )
    df = expand(df) if expand else df
    block_size = max(get_block_rows(df.sparkSession), row_count // MAX_BLOCKS)
    if row_count >= _MIN_BLOCKS * block_size:
        sort_key = F.struct(*order_by, "_tie")
        boundaries, max_boundaries = materialize_and_aggregate(
            _sample_block_boundaries(df, keys, sort_key, block_size),
            F.max(F.size("_cuts")),
        )
        if max_boundaries:
            with_boundaries = join_skewed(
                df.withColumn("_place", sort_key),
                materialize_lookup(boundaries),
                keys,
                "left",
            )
            return OrderedGroups(
                _assign_blocks(with_boundaries, max_boundaries),
                [*keys, *_BLOCK_KEYS],
                [*order_by, "_tie"],
            )
    return OrderedGroups(df.drop("_tie"), keys, order_by)


def _sample_block_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column, block_size: int
) -> DataFrame:
    """Return a ``_group`` id and sorted boundaries (``_cuts``) about ``block_size`` rows apart for each hot group."""
    step = min(_SAMPLES_PER_BLOCK, block_size)
    return (
        df.sample(step / block_size, seed=0)
        .select(*keys, sort_key.alias("_cut"))
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(F.col("_rank") % step == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        .withColumn("_group", F.monotonically_increasing_id())
    )


def _assign_blocks(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Set each row's ``_block`` to the number of boundaries below its sort key, using binary search."""
    df = df.withColumn("_block", F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = f"_block + {1 << power}"
        df = df.withColumn(
            "_block",
            F.expr(f"if(get(_cuts, {candidate} - 1) < _place, {candidate}, _block)"),
        )
    return df.drop("_cuts", "_place")


def _filter_hot_groups(df: DataFrame) -> DataFrame:
    return df.filter("_group IS NOT NULL")


def _block_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_block")


def _join_block_summaries(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join the block summaries. If they are broadcast, ``df`` stays partitioned and sorted for the next window."""
    return df.join(materialize_lookup(summaries), _BLOCK_KEYS, "left")


def _with_decimal_headroom(df: DataFrame, name: str) -> Column:
    """Cast precision-38 decimals to precision 37, because Spark drops a decimal place when adding at full precision."""
    dtype = df.schema[name].dataType
    return (
        F.col(name).cast(f"decimal(37,{dtype.scale})")
        if getattr(dtype, "precision", 0) == 38
        else F.col(name)
    )


def _solve_linear_recurrence(
    df: DataFrame, order_by: Sequence[str], shift_cols: Sequence[str]
) -> DataFrame:
    """Replace each column in ``shift_cols`` with ``x = _scale * previous x + shift`` within every partition.

    ``df`` must come directly from a window so that each group is in one partition, and a group's first
    row must have ``_scale`` 0. Rows are streamed in Arrow batches, so no group has to fit in memory.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = np.zeros((len(shift_cols), 1))
        for batch in filter(len, batches):
            scale = np.array(batch["_scale"], dtype=float)
            values = np.array(
                [np.array(batch[name], dtype=float) for name in shift_cols]
            )
            stride = 1
            while stride < len(scale):
                values[:, stride:] += scale[stride:] * values[:, :-stride]
                scale[stride:] = scale[stride:] * scale[:-stride]
                stride *= 2
            values += scale * carry
            carry = values[:, -1:]
            for name, solution in zip(shift_cols, values):
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(solution)
                )
            yield batch

    return (
        df.sortWithinPartitions(*order_by)
        .mapInArrow(scan_partition, df.schema)
        .drop("_scale")
    )
