"""Merge polled fills into the fill history and maintain the cleaned ledger that reports read."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.feeds.records import LIST_ORDER, extract_fills
from fillbook.functions.times import utc_date
from fillbook.functions.values import from_product_sum, product_sum
from fillbook.markets import FILL_FIELDS, MARKETS, Market
from fillbook.operators.ordered import ordered_groups, previous_non_null, row_number
from fillbook.operators.rows import first_per_key, union_all
from fillbook.sources.schemas import MERGE_COLUMNS
from fillbook.sources.tables import FillTables
from fillbook.trading.fills import (
    FILL_KEY,
    FILL_VALUE_COLUMNS,
    executions,
    executions_with_copies,
    union_raw_fills,
    parse_fills,
)

LEDGER_KEY = [*FILL_KEY, "fill_date"]
LEDGER_DAY_KEY = ["account_id", "contract_type", "fill_date"]

_DAILY_TOTAL_COLUMNS = ("executions", "volume_usd", "fees_usd")
_RAW_VALUE_COLUMNS = [name for name in FILL_FIELDS if name not in FILL_KEY]


def get_latest_polled_fills(
    replies: DataFrame, markets: Collection[Market]
) -> DataFrame:
    """Return one raw record per fill: its first occurrence in the latest poll that contains it."""
    polled_fills = extract_fills(replies, markets, "landed_ts").dropna(
        subset=["fill_id", "instrument"]
    )
    return first_per_key(polled_fills, FILL_KEY, [F.desc("poll_ts"), *LIST_ORDER]).drop(
        *LIST_ORDER
    )


def merge_polled_fills(
    polled_fills: DataFrame, stored_fills: FillTables, last_seen: DataFrame
) -> DataFrame:
    """Return the :func:`get_latest_polled_fills` rows newer than both the stored version and the last-seen time.

    ``action`` is inserted, updated or unchanged, based on the parsed ``FILL_VALUE_COLUMNS``. ``differs``
    flags a change in any raw field, and ``earlier_dates`` holds the fill dates of previous versions.
    """

    def pack_version(fills: DataFrame, name: str, *extra_columns: str) -> DataFrame:
        parsed_fills = parse_fills(
            fills.withColumn("texts", F.struct(*_RAW_VALUE_COLUMNS)), FILL_VALUE_COLUMNS
        )
        return parsed_fills.select(
            *FILL_KEY,
            F.struct(
                "texts", F.struct(*FILL_VALUE_COLUMNS).alias("read"), *extra_columns
            ).alias(name),
        )

    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN new.read = old.read THEN 'unchanged' ELSE 'updated' END"
    dates = F.array_append(
        F.coalesce("old.earlier_dates", F.array()), utc_date("old.read.fill_ts")
    )
    return (
        pack_version(polled_fills, "new", "poll_ts", "landed_ts")
        .join(
            pack_version(
                union_raw_fills(stored_fills, *MERGE_COLUMNS), "old", *MERGE_COLUMNS
            ),
            FILL_KEY,
            "left",
        )
        .join(last_seen.selectExpr(*FILL_KEY, "poll_ts AS seen_ts"), FILL_KEY, "left")
        .filter("coalesce(new.poll_ts > greatest(old.poll_ts, seen_ts), true)")
        .withColumn("earlier_dates", F.array_distinct(F.array_compact(dates)))
        .selectExpr(
            *FILL_KEY,
            "new.texts.*",
            "new.landed_ts",
            "new.poll_ts",
            "earlier_dates",
            f"{action} AS action",
            "NOT new.texts <=> old.texts AS differs",
        )
    )


def get_first_seen_fills(replies: DataFrame) -> DataFrame:
    """Return one parsed record per fill, from the poll with the earliest ``arrival`` that contains it."""
    polled_fills = extract_fills(replies, MARKETS, "arrival").filter(
        "fill_id IS NOT NULL"
    )
    first_seen = first_per_key(
        polled_fills,
        ["account_id", "fill_id", "contract_type"],
        ["arrival", "poll_ts", *LIST_ORDER],
    )
    return parse_fills(first_seen, FILL_VALUE_COLUMNS).select(
        *FILL_KEY, "poll_ts", *FILL_VALUE_COLUMNS
    )


def get_fill_revisions(replies: DataFrame) -> DataFrame:
    """Return every version of a polled fill after the first, with the ``previous`` version and ``changed_fields``.

    A version is a distinct combination of ``FILL_VALUE_COLUMNS``, however often it appears. ``revision``
    numbers the versions by first-seen time, with ties broken by their values.
    """
    versions = (
        parse_fills(
            extract_fills(replies, MARKETS).filter("fill_id IS NOT NULL"),
            FILL_VALUE_COLUMNS,
        )
        .groupBy(*FILL_KEY, *FILL_VALUE_COLUMNS)
        .agg(F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"))
    )
    changed_fields_sql = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')" for name in FILL_VALUE_COLUMNS
    )
    return (
        ordered_groups(versions, FILL_KEY, ["first_seen", *FILL_VALUE_COLUMNS])
        .running(
            revision=row_number().before(),
            previous=previous_non_null(F.struct(*FILL_VALUE_COLUMNS)),
        )
        .rows()
        .filter("revision > 0")
        .withColumn(
            "changed_fields", F.expr(f"array_compact(array({changed_fields_sql}))")
        )
    )


def build_ledger_rows(fills: FillTables, have_copies: bool = True) -> DataFrame:
    """Build one parsed row per execution, with dollar values and fill date. Only deduplication requires a shuffle."""
    get_executions = executions if have_copies else executions_with_copies
    amount_columns = [
        "price",
        "quantity",
        "fee",
        "closed_size",
        "dollar_value",
        "dollar_fee",
    ]
    value_columns = [*amount_columns, "opening", "liquidation", "fill_ts"]
    return get_executions(
        fills, "order_id", "instrument", "coin", "is_buy", *value_columns
    ).select(
        *FILL_KEY,
        "order_id",
        "instrument",
        "coin",
        F.expr("if(is_buy, 'buy', 'sell') AS side"),
        *value_columns,
        utc_date("fill_ts").alias("fill_date"),
    )


def get_ledger_keys(fills: FillTables) -> DataFrame:
    """Return every ``LEDGER_KEY`` under which the ledger may store a version of the given fills."""
    has_earlier_dates = all(
        "earlier_dates" in table.columns for table in fills.values()
    )
    raw_fills = union_raw_fills(
        fills, "earlier_dates" if has_earlier_dates else "array() AS earlier_dates"
    )
    dates = F.concat(
        F.coalesce("earlier_dates", F.array()), F.array(utc_date("fill_ts"))
    )
    return (
        parse_fills(raw_fills, ["fill_ts"])
        .select(*FILL_KEY, F.explode(dates).alias("fill_date"))
        .dropna()
        .distinct()
    )


def diff_ledger_rows(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the inserted and updated ledger rows, plus a key-only tombstone for each deleted row."""
    return union_all(
        [
            new_rows.subtract(old_rows.select(*new_rows.columns)),
            old_rows.select(*LEDGER_KEY).join(new_rows, LEDGER_KEY, "anti"),
        ]
    )


def restate_daily_totals(old_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the totals per ``LEDGER_DAY_KEY`` altered by the changes from :func:`diff_ledger_rows`.

    ``old_rows`` must contain all ledger rows for the affected days, before the changes are applied.
    """
    replaced_keys = changes.select(*LEDGER_KEY, F.lit(True).alias("replaced"))
    rows = union_all(
        [
            old_rows.join(replaced_keys, LEDGER_KEY, "left").selectExpr(
                "*", "true AS was", "replaced IS NULL AS stands"
            ),
            changes.selectExpr("*", "false AS was", "side IS NOT NULL AS stands"),
        ]
    )

    def build_aggregates(condition: str, prefix: str) -> list[Column]:
        def sum_usd(column: str) -> Column:
            total = product_sum(F.expr(f"if({condition}, coalesce({column}, 0), 0)"))
            return from_product_sum(total, lambda exact_sum: exact_sum.cast("string"))

        aggregates = [
            F.count_if(condition),
            sum_usd("dollar_value"),
            sum_usd("dollar_fee"),
        ]
        return [
            aggregate.alias(prefix + name)
            for aggregate, name in zip(aggregates, _DAILY_TOTAL_COLUMNS)
        ]

    # Compare sums as decimal strings, since a double could hide a small change in a large total.
    daily_totals = rows.groupBy(*LEDGER_DAY_KEY).agg(
        *build_aggregates("stands", ""), *build_aggregates("was", "previous_")
    )
    changed_totals = daily_totals.filter(
        " OR ".join(f"{name} != previous_{name}" for name in _DAILY_TOTAL_COLUMNS)
    )
    return changed_totals.withColumns(
        {
            name: F.col(name).cast("double")
            for name in daily_totals.columns
            if name.endswith("_usd")
        }
    )
