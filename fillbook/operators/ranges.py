"""Range count, minimum and maximum queries over intervals of any length.

Facts are pre-aggregated into cells that grow ``2 ** _BITS_PER_LEVEL`` times wider per level. Any
interval decomposes into at most two runs of whole cells per level, so a query reads a bounded number
of aggregates instead of every fact in the interval.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.values import sum_or_zero
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.rows import union_all
from fillbook.runtime import materialize_and_aggregate

_BITS_PER_LEVEL = 6
_FAN_OUT = 1 << _BITS_PER_LEVEL


def range_extremes(
    intervals: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the count (``facts``), min (``low``) and max (``high``) of the facts in each interval, matched on ``keys``.

    ``intervals`` must have distinct rows with inclusive integer bounds ``first <= last``. ``facts`` must have
    an integer position ``at`` and a ``value``.
    """
    intervals, max_length = materialize_and_aggregate(
        intervals, F.expr("max(last - first + 1)")
    )
    level = F.explode(
        F.lit(list(range(0, max(max_length.bit_length(), 1), _BITS_PER_LEVEL)))
    ).alias("_shift")
    parent_keys = [*keys, "_shift", "_parent"]
    runs = _decompose_intervals(intervals.select("*", level)).withColumn(
        "_parent", F.shiftright("_from", _BITS_PER_LEVEL)
    )

    # Pre-aggregate facts by position before exploding them across levels, and keep only cells that a run may read.
    position_stats = facts.groupBy(*keys, "at").agg(
        F.count("*").alias("facts"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    exploded = position_stats.select("*", level).withColumn(
        "_cell", F.expr("shiftright(at, _shift)")
    )
    required_parents = materialize_lookup(runs.select(*parent_keys).distinct())
    aggregates = (
        sum_or_zero("facts").alias("facts"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    cells = (
        join_skewed(
            exploded.withColumn("_parent", F.shiftright("_cell", _BITS_PER_LEVEL)),
            required_parents,
            parent_keys,
            "left_semi",
        )
        .groupBy(*parent_keys, "_cell")
        .agg(*aggregates)
    )
    matched_cells = join_skewed(runs, cells, parent_keys).filter(
        "_from <= _cell AND _cell < _until"
    )
    return (
        union_all([intervals, matched_cells])
        .groupBy(*intervals.columns)
        .agg(*aggregates)
    )


def _decompose_intervals(levels: DataFrame) -> DataFrame:
    """Return each level's cells that lie inside an interval while their parent does not, as a run at each end."""
    return (
        levels.withColumns(
            {
                "_start": F.expr("shiftright(first - 1, _shift) + 1"),
                "_stop": F.expr("shiftright(last + 1, _shift)"),
            }
        )
        .withColumn(
            "_left_end", F.expr(f"least(_start + pmod(-_start, {_FAN_OUT}), _stop)")
        )
        .withColumn(
            "_right_start",
            F.expr(f"greatest(_stop - pmod(_stop, {_FAN_OUT}), _left_end)"),
        )
        .selectExpr(
            *levels.columns,
            "stack(2, _start, _left_end, _right_start, _stop) AS (_from, _until)",
        )
        .filter("_from < _until")
    )
