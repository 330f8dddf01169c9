"""Derivative positions as reported by the venue. A position is *open* if its value is positive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.feeds.records import (
    LIST_ORDER,
    POSITION_AMOUNTS,
    has_unknown_contract_type,
    explode_records,
)
from fillbook.functions.values import AMOUNT_TYPE, amount
from fillbook.markets import INVERSE, LINEAR, Market
from fillbook.operators.joins import join_skewed, join_null_safe
from fillbook.operators.ordered import ordered_groups, previous_non_null, row_number
from fillbook.operators.rows import (
    first_per_key,
    union_all,
    with_columns_evaluated_once,
)

SNAPSHOT_KEY = ["account_id", "poll_ts"]
SNAPSHOT_POSITION_KEY = [*SNAPSHOT_KEY, "contract_type", "symbol"]
POSITION_KEY = ["account_id", "contract_type", "symbol"]
IS_OPEN = "symbol IS NOT NULL AND position_value > 0"

POSITION_CHANGES_SCHEMA = (
    "account_id bigint, poll_ts timestamp, contract_type string, symbol string, change string, "
    f"side string, size {AMOUNT_TYPE}, previous_side string, previous_size {AMOUNT_TYPE}"
)


def parse_positions(snapshots: DataFrame) -> DataFrame:
    """Parse the amount columns of position snapshots."""
    return with_columns_evaluated_once(
        snapshots, **{name: amount(name) for name in POSITION_AMOUNTS}
    )


def get_open_positions(positions: DataFrame, symbol: str | None = None) -> DataFrame:
    """One row per snapshot, contract type and open symbol, or just the given one: the last open row listed."""
    if symbol is not None:
        positions = positions.filter(F.col("symbol") == symbol)
    reverse_list_order = [
        F.desc(name) for name in LIST_ORDER if name in positions.columns
    ]
    return first_per_key(
        positions.filter(IS_OPEN), SNAPSHOT_POSITION_KEY, reverse_list_order
    )


def get_open_symbols(raw_positions: DataFrame) -> DataFrame:
    """Which symbols are open in which snapshot or poll, under which contract type, going by rows of text."""
    parsed_positions = with_columns_evaluated_once(
        raw_positions, position_value=amount("position_value")
    )
    return parsed_positions.filter(IS_OPEN).select(*SNAPSHOT_POSITION_KEY).distinct()


def get_open_symbols_by_poll(replies: DataFrame) -> DataFrame:
    """Return the symbols with an open position in each poll."""
    positions = explode_records(
        replies.filter(~has_unknown_contract_type()),
        "positions",
        ("symbol", "position_value"),
    )
    return get_open_symbols(
        positions.select(*SNAPSHOT_KEY, "contract_type", "record.*")
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the rows of each account's latest snapshot."""
    latest_keys = snapshots.groupBy("account_id").agg(F.max("poll_ts").alias("poll_ts"))
    return join_skewed(snapshots, latest_keys, SNAPSHOT_KEY, "left_semi")


def get_current_open_symbols(snapshots: DataFrame) -> DataFrame:
    """Return the symbols that are open in each account's latest snapshot."""
    return get_open_symbols(get_latest_snapshots(snapshots)).select(*POSITION_KEY)


def summarize_open_symbols(positions: DataFrame) -> DataFrame:
    """Per snapshot, the open symbols of each contract type, and whether there are any."""

    def collect_open_symbols(market: Market) -> Column:
        is_open = F.expr(IS_OPEN) & (F.col("contract_type") == market.contract_type)
        return F.sort_array(F.collect_set(F.when(is_open, F.col("symbol"))))

    return (
        positions.groupBy(*SNAPSHOT_KEY)
        .agg(
            collect_open_symbols(INVERSE).alias("inverse_symbols"),
            collect_open_symbols(LINEAR).alias("linear_symbols"),
        )
        .withColumn(
            "in_position", F.expr("size(inverse_symbols) + size(linear_symbols) > 0")
        )
    )


def detect_position_changes(
    snapshots: DataFrame, initial_state: DataFrame
) -> DataFrame:
    """Detect position changes between each account's consecutive snapshots.

    ``initial_state`` holds the latest change to each position before these snapshots. It is the
    baseline for an account's first snapshot, whose ``previous_ts`` is null.
    """
    snapshot_keys = snapshots.select(*SNAPSHOT_KEY).distinct()
    timeline = (
        ordered_groups(snapshot_keys, ["account_id"], ["poll_ts"])
        .running(previous_ts=previous_non_null("poll_ts"))
        .rows()
    )
    current_positions = get_open_positions(parse_positions(snapshots)).selectExpr(
        *SNAPSHOT_POSITION_KEY, "struct(side, size) AS now"
    )
    previous_positions = union_all(
        [
            current_positions.withColumnsRenamed(
                {"poll_ts": "previous_ts", "now": "was"}
            ),
            initial_state.filter("change != 'exited'").selectExpr(
                *POSITION_KEY, "struct(side, size) AS was"
            ),
        ]
    )
    change_expr = """
        CASE WHEN was IS NULL THEN 'entered' WHEN now IS NULL THEN 'exited'
             WHEN now.side <=> was.side THEN 'resized' ELSE 'reversed' END AS change
    """
    return (
        join_null_safe(previous_positions, timeline, ["account_id", "previous_ts"])
        .join(current_positions, SNAPSHOT_POSITION_KEY, "full")
        .filter("NOT now <=> was")
        .selectExpr(
            *SNAPSHOT_POSITION_KEY,
            change_expr,
            "now.*",
            "was.side AS previous_side",
            "was.size AS previous_size",
        )
    )


def get_latest_position_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change to each position, which gives its current state."""
    return first_per_key(changes, POSITION_KEY, [F.desc("poll_ts")])


def build_position_episodes(snapshots: DataFrame) -> DataFrame:
    """Group consecutive snapshots in which a symbol stayed open on the same side into episodes.

    Uses gaps and islands: an account's snapshots and a position's rows are both numbered from latest
    to earliest. The difference between the row numbers is constant within an episode and identifies it.
    """
    snapshot_keys = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("_age", -F.unix_micros("poll_ts"))
    )
    timeline = ordered_groups(snapshot_keys, ["account_id"], ["_age"]).running(
        back=row_number(), next_ts=previous_non_null("poll_ts")
    )
    position_side_key = [*POSITION_KEY, "side"]
    open_positions = (
        get_open_positions(parse_positions(snapshots))
        .join(timeline.rows(), SNAPSHOT_KEY)
        .select(*position_side_key, "poll_ts", "next_ts", "back", "position_value")
    )
    return (
        ordered_groups(open_positions, position_side_key, ["back"])
        .running(appearance=row_number())
        .rows()
        .groupBy(*position_side_key, F.expr("back - appearance").alias("_run"))
        .agg(
            F.min("poll_ts").alias("first_ts"),
            F.max("poll_ts").alias("last_ts"),
            F.max_by("next_ts", "poll_ts").alias("ended_ts"),
            F.count("*").alias("snapshots"),
            F.max("position_value").alias("peak_value"),
        )
        .drop("_run")
    )
