"""Change detection for journal candidates.

Successive polls return the same trade repeatedly. A candidate is a change unless it equals the
previous one for the same state key. This differs from deduplication: A, B, A is three changes, and
a trade that gains a fill is also a change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.entries import state_key
from fillbook.operators.joins import join_skewed
from fillbook.operators.ordered import (
    OrderedGroups,
    running_count_if,
    running_max,
    ordered_groups,
    previous_non_null,
)
from fillbook.operators.rows import first_per_key
from fillbook.trading.candidates import RECORD_FIELDS

STATE_KEY = ["account_id", "state_key"]
STATE_COLUMNS = [*STATE_KEY, "poll_ts", "record"]
PRICE_TOLERANCE = 1e-8

# Sort order of the candidates for each key. Within a poll, inverse sorts before linear.
_PROCESSING_ORDER = ["poll_ts", "contract_type"]
_CHANGE_DETECTION_COLUMNS = [
    *STATE_COLUMNS,
    "contract_type",
    "instrument",
    "entry_price",
    "changed",
    "is_newest",
]
_AFFECTS_STATE = "counts AND (changed OR is_newest)"


def with_state_key_and_record(candidates: DataFrame) -> DataFrame:
    """Add ``state_key`` and nest the compared fields in a ``record`` struct."""
    new_columns = {
        "state_key": state_key("contract_type", "instrument"),
        "record": F.struct(*RECORD_FIELDS),
    }
    return candidates.withColumns(new_columns).drop(*RECORD_FIELDS)


def filter_unlogged_candidates(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Return the keyed candidates that differ from the stored record, comparing each independently."""
    return (
        _join_stored_state(candidates, state)
        .filter(record_differs_sql("stored.record"))
        .drop("stored")
    )


def judged(
    candidates: DataFrame, state: DataFrame, in_landing_order: bool = False
) -> DataFrame:
    """Return the keyed candidates flagged ``changed``, plus the latest per key (``is_newest``) for updating state.

    Only polls newer than the key's stored state are considered. They are processed in poll time order,
    or in arrival order if ``in_landing_order`` is set. In arrival order, a candidate is ignored if a
    newer poll has already produced one for its key.
    """
    return (
        _sequence_candidates(candidates, state, in_landing_order)
        .rows()
        .filter(_AFFECTS_STATE)
        .select(*_CHANGE_DETECTION_COLUMNS)
    )


def detect_versioned_changes(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Detect changes like :func:`judged` in arrival order, adding the new ``version`` and the ``change`` type.

    ``state`` must have a ``version`` column.
    """
    change_type_sql = """
        CASE WHEN before IS NULL THEN 'first'
             WHEN record.trade_ref <=> before.trade_ref AND record.side <=> before.side THEN 'amended'
             ELSE 'new_trade' END AS change
    """
    return (
        _sequence_candidates(candidates, state, in_landing_order=True)
        .running(changes=running_count_if(F.expr("counts AND changed")))
        .rows()
        .filter(_AFFECTS_STATE)
        .selectExpr(
            *_CHANGE_DETECTION_COLUMNS,
            "coalesce(stored.version, 0) + changes AS version",
            change_type_sql,
        )
    )


def merged_state(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Return the full state after upserting the candidates, with the ``action`` taken for each key."""

    def select_version_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*STATE_KEY, f"struct(poll_ts, record) AS {alias}")

    latest_df = first_per_key(
        with_state_key_and_record(candidates),
        STATE_KEY,
        [F.desc(name) for name in _PROCESSING_ORDER],
    )
    action_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new.poll_ts > old.poll_ts THEN 'replaced' ELSE 'kept' END"
    return (
        select_version_struct(state, "old")
        .join(select_version_struct(latest_df, "new"), STATE_KEY, "full")
        .withColumn("action", F.expr(action_sql))
        .withColumn("survivor", F.expr("if(action = 'kept', old, new)"))
        .select(*STATE_KEY, "survivor.*", "action")
    )


def record_differs_sql(other_record: str) -> str:
    """Build a null-safe SQL predicate: true if ``other_record`` is null or differs from ``record`` in any field."""
    equality_checks = [
        f"record.{name} <=> {other_record}.{name}"
        for name in RECORD_FIELDS
        if name != "price"
    ]
    price_within_tolerance = (
        f"abs(record.price - {other_record}.price) <= {PRICE_TOLERANCE}"
    )
    equality_checks.append(
        f"coalesce({price_within_tolerance}, record.price <=> {other_record}.price)"
    )
    return f"{other_record} IS NULL OR NOT ({' AND '.join(equality_checks)})"


def _join_stored_state(candidates: DataFrame, state: DataFrame) -> DataFrame:
    stored_df = state.select(
        *STATE_KEY, F.struct(*state.drop(*STATE_KEY).columns).alias("stored")
    )
    return join_skewed(
        with_state_key_and_record(candidates), stored_df, STATE_KEY, "left"
    )


def _sequence_candidates(
    candidates: DataFrame, state: DataFrame, in_landing_order: bool
) -> OrderedGroups:
    """Order each key's unprocessed candidates and compare each with the previous record.

    ``counts`` is false for out-of-order candidates, ``before`` holds the previous record, and
    ``changed`` flags candidates that differ from it.
    """
    unprocessed_df = _join_stored_state(candidates, state).filter(
        "stored IS NULL OR poll_ts > stored.poll_ts"
    )
    if in_landing_order:
        groups = ordered_groups(
            unprocessed_df, STATE_KEY, ["arrival", *_PROCESSING_ORDER]
        ).running(newest_ts=running_max("poll_ts"))
        groups = groups.derive(counts="poll_ts = newest_ts")
    else:
        groups = ordered_groups(unprocessed_df, STATE_KEY, _PROCESSING_ORDER).derive(
            counts="true"
        )
    return (
        groups.running(
            before=previous_non_null(F.expr("if(counts, record, NULL)")),
            last=running_max(F.struct(*_PROCESSING_ORDER)).overall(),
        )
        .derive(
            before="coalesce(before, stored.record)",
            is_newest=f"last = struct({', '.join(_PROCESSING_ORDER)})",
        )
        .derive(changed=record_differs_sql("before"))
    )
