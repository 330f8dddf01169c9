"""Sweep-line temporal joins that avoid generating row pairs.

Probes (the rows to enrich) and facts (the rows to look up) are merged into one ordered sequence per
key, and running aggregates resolve every probe in one pass. The work is linear in both inputs,
regardless of how many facts match a probe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.values import to_column
from fillbook.operators.ordered import (
    WindowAggregate,
    last_non_null,
    ordered_groups,
    running_sum,
)
from fillbook.operators.rows import union_all

SWEEP_ORDER = ("_at", "_is_probe")


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    on: str,
    value: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add to each probe the ``value`` of the latest fact at or before it with the same ``keys``, or null.

    Both sides are ordered by their ``on`` column. ``ties`` lists additional fact columns used as
    tiebreakers.
    """
    merged = union_all(
        [
            probes.withColumn("_is_probe", F.lit(True)),
            facts.withColumn("_is_probe", F.lit(False)),
        ]
    )
    forward_filled = (
        ordered_groups(merged, keys, [on, "_is_probe", *ties])
        .running(_answer=last_non_null(value))
        .rows()
    )
    return forward_filled.filter("_is_probe").select(
        *probes.columns, F.col("_answer").alias(value)
    )


def build_sweep_events(
    probes: DataFrame, position: Column, facts: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Build sweep events from probes and from facts that are active from ``start`` to ``end``, inclusive.

    All three positions are integers. Each fact produces a start event and an end event. Sort the
    result by ``SWEEP_ORDER``, aggregate with :func:`sum_active`, then apply :func:`filter_probes`.
    """
    return union_all(
        [
            _explode_events(probes, _probe_event(position)),
            _explode_events(facts, *_interval_events(start, end)),
        ]
    )


def build_self_sweep_events(
    df: DataFrame, position: Column, start: Column, end: Column
) -> DataFrame:
    """Like :func:`build_sweep_events` in one scan: all rows are facts, and those with a ``position`` are also probes."""
    return _explode_events(
        df, _probe_event(position), *_interval_events(start, end)
    ).filter("_at IS NOT NULL")


def sum_active(value: Column | str) -> WindowAggregate:
    """Return the sum of an integer or decimal value over the active facts, or 0 if there are none."""
    value = to_column(value)
    return running_sum(
        F.when(F.col("_is_probe"), 0).when(F.col("_enters"), value).otherwise(-value)
    )


def last_activated(value: Column | str) -> WindowAggregate:
    """Return the value of the most recently activated fact, even if it is no longer active."""
    return last_non_null(F.when(F.col("_enters"), to_column(value)))


def filter_probes(events: DataFrame) -> DataFrame:
    """Keep only the probe events and drop the sweep columns."""
    return events.filter("_is_probe").drop("_at", "_is_probe", "_enters")


def collapse_self_sweep_events(events: DataFrame, probe_condition: str) -> DataFrame:
    """Undo :func:`build_self_sweep_events`: keep a row's probe if ``probe_condition`` holds, otherwise its start event."""
    return events.filter(f"if({probe_condition}, _is_probe, _enters)").drop(
        "_at", "_is_probe", "_enters"
    )


def null_unless_probe(value: Column | str) -> Column:
    """Return ``value`` for probes and null for facts, which reduces the size of fact events in a sweep."""
    return F.when(F.col("_is_probe"), to_column(value))


def _event_struct(position: Column, is_probe: bool, enters: bool) -> Column:
    return F.struct(
        position.alias("_at"),
        F.lit(is_probe).alias("_is_probe"),
        F.lit(enters).alias("_enters"),
    )


def _probe_event(position: Column) -> Column:
    return _event_struct(position, is_probe=True, enters=False)


def _interval_events(start: Column, end: Column) -> tuple[Column, Column]:
    return _event_struct(start, is_probe=False, enters=True), _event_struct(
        end + 1, is_probe=False, enters=False
    )


def _explode_events(df: DataFrame, *events: Column) -> DataFrame:
    return df.select("*", F.inline(F.array(*events)))
