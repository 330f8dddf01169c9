"""Update journal pages with exit details once their position has closed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.analytics.trips import build_round_trips
from fillbook.functions.properties import encode_property
from fillbook.functions.times import SECOND, period_start, utc_text
from fillbook.journal.entries import (
    ENTRY_PROPERTIES,
    EXIT_PROPERTIES,
    parse_timestamp_prefix,
)
from fillbook.journal.pages import PAGE_KEY, with_properties
from fillbook.markets import DERIVATIVE_TYPES
from fillbook.operators.rows import (
    conform_to_schema,
    first_per_key,
    with_columns_evaluated_once,
)
from fillbook.operators.temporal import as_of_join
from fillbook.trading.fills import IS_INVERSE, ExecutionSource

PAGE_UPDATES_SCHEMA = (
    "account_id bigint, page_id string, asset string, side string, entry_ts timestamp, contract_type string, "
    "trip_no bigint, exit_price double, exit_date string, payload string"
)

_POSITION_KEY = ["account_id", "contract_type", "asset", "side"]


def build_exit_updates(pages: DataFrame, fills: ExecutionSource) -> DataFrame:
    """Build a JSON update ``payload`` for each page that has no exit details and whose round trip has closed.

    A page is matched to the latest trip with the same asset and side that was open during its entry second.
    If both contract types match, the inverse trip takes precedence.
    """
    property_specs = {
        name: ENTRY_PROPERTIES[name] for name in ("asset", "side", "entry_date")
    } | EXIT_PROPERTIES
    pending_pages = (
        with_columns_evaluated_once(
            with_properties(pages, **property_specs),
            entry_ts=parse_timestamp_prefix("entry_date"),
        )
        .filter("exit_price IS NULL AND exit_date IS NULL AND entry_ts IS NOT NULL")
        .select(
            *PAGE_KEY,
            "asset",
            "side",
            "entry_ts",
            F.explode(F.lit(list(DERIVATIVE_TYPES))).alias("contract_type")
        )
    )
    trips = build_round_trips(fills).withColumnRenamed("instrument", "asset")
    trip = F.struct(
        "trip_no", "closed_ts", F.col("shown_exit_price").alias("exit_price")
    ).alias("trip")
    trips = trips.select(
        *_POSITION_KEY,
        period_start("opened_ts", SECOND).alias("entry_ts"),
        "trip_no",
        trip
    )

    # A position's trips never overlap, so if the latest one closed before the entry, all earlier ones did too.
    matched = as_of_join(
        pending_pages, trips, _POSITION_KEY, "entry_ts", "trip", ["trip_no"]
    ).select("*", "trip.*")
    open_at_entry = matched.filter(
        "trip IS NOT NULL AND (closed_ts IS NULL OR closed_ts >= entry_ts)"
    )
    closed = first_per_key(open_at_entry, PAGE_KEY, [F.expr(IS_INVERSE).desc()]).filter(
        "closed_ts IS NOT NULL"
    )

    properties = [
        encode_property(F.col(column), prop_type).alias(name)
        for column, (name, prop_type) in EXIT_PROPERTIES.items()
    ]
    payload = F.to_json(F.struct(F.struct(*properties).alias("properties")))
    return conform_to_schema(
        closed.withColumn("exit_date", utc_text("closed_ts")).withColumn(
            "payload", payload
        ),
        PAGE_UPDATES_SCHEMA,
    )
