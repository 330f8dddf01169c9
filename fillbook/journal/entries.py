"""Build journal entries from trades, and the requests that create their pages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.entries import exchange_name, side_label
from fillbook.functions.properties import encode_property
from fillbook.functions.times import utc_text
from fillbook.functions.values import iso_time
from fillbook.journal.pages import (
    get_latest_reads,
    extract_pages,
    filter_replies_by_reads,
    with_properties,
)
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.sources.tables import FillTables
from fillbook.trading.fills import HOLDING_KEY
from fillbook.trading.positions import get_current_open_symbols
from fillbook.trading.trades import get_latest_stored_opening_trades, get_stored_trades

# Maps each entry column to the name and type of its page property.
ENTRY_PROPERTIES = {
    "name": ("Name", "title"),
    "asset": ("Asset", "select"),
    "entry_price": ("Entry Price", "number"),
    "entry_date": ("Entry Date", "date"),
    "side": ("Side", "select"),
    "market": ("Market", "select"),
    "exchange": ("Exchange", "select"),
}
ENTRY_COLUMNS = list(ENTRY_PROPERTIES)
EXIT_PROPERTIES = {
    "exit_price": ("Exit Price", "number"),
    "exit_date": ("Exit Date", "date"),
}


class EntryLabels(NamedTuple):
    """Market and Exchange labels for entries. ``exchange`` defaults to each entry's own venue."""

    market: str = "Cryptocurrency"
    exchange: str | None = None

    def added_to(self, trades: DataFrame) -> DataFrame:
        """Add the ``market`` and ``exchange`` columns to ``trades``."""
        exchange = (
            exchange_name("contract_type")
            if self.exchange is None
            else F.lit(self.exchange)
        )
        return trades.withColumns({"market": F.lit(self.market), "exchange": exchange})


def truncate_entry_date(entry_date: str) -> Column:
    """Truncate a page's date string to seconds. Manually created pages may add fractional seconds or a time zone."""
    return F.substring(entry_date, 1, len("yyyy-MM-ddTHH:mm:ss"))


def parse_timestamp_prefix(column: str) -> Column:
    """Parse a journal date as a UTC timestamp, ignoring anything after the seconds."""
    return iso_time(F.concat(truncate_entry_date(column), F.lit("Z")))


def entries(trades: DataFrame, *also: str, name: str = "trade") -> DataFrame:
    """Build one entry per trade, followed by the trade's key columns and the extra columns in ``also``.

    ``poll_ts`` is null unless the trade came from a poll. Unlabeled trades get the default :class:`EntryLabels`.
    """
    if "market" not in trades.columns:
        trades = EntryLabels().added_to(trades)
    return trades.select(
        "account_id",
        (
            "poll_ts"
            if "poll_ts" in trades.columns
            else F.expr("timestamp(NULL) AS poll_ts")
        ),
        "contract_type",
        F.lit(name).alias("name"),
        F.expr("instrument AS asset"),
        "entry_price",
        utc_text("trade_ts").alias("entry_date"),
        side_label("contract_type", "side").alias("side"),
        "market",
        "exchange",
        "trade_ref",
        F.expr("coalesce(side, '') AS trade_side"),
        "trade_ts",
        *also,
    )


def addressed(journal_entries: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Add each entry's target ``database_id``, or null if its account has no database."""
    if accounts is None:
        return journal_entries.withColumn("database_id", F.lit(None).cast("string"))
    return join_skewed(
        journal_entries,
        accounts.select("account_id", "database_id"),
        ["account_id"],
        "left",
    )


def build_page_requests(routed_entries: DataFrame) -> DataFrame:
    """Filter to entries with a target database and add the JSON ``payload`` that creates each page."""
    properties = [
        encode_property(F.col(column), prop_type).alias(name)
        for column, (name, prop_type) in ENTRY_PROPERTIES.items()
    ]
    request = F.struct(
        F.struct("database_id").alias("parent"),
        F.struct(*properties).alias("properties"),
    )
    payload = F.to_json(request, {"ignoreNullFields": "false"})
    return routed_entries.filter("database_id IS NOT NULL").withColumn(
        "payload", payload
    )


def get_open_position_entries(snapshots: DataFrame, fills: FillTables) -> DataFrame:
    """For each currently open position, return the entry for its symbol's latest stored opening trade."""
    open_symbols = get_current_open_symbols(snapshots).withColumnRenamed(
        "symbol", "instrument"
    )
    return entries(
        get_latest_stored_opening_trades(fills).join(
            open_symbols, HOLDING_KEY, "left_semi"
        )
    )


def find_unjournaled_entries(
    fills: FillTables,
    validated_responses: DataFrame,
    labels: EntryLabels = EntryLabels(),
) -> DataFrame:
    """Return entries for opening trades that have no page in the account's current journal.

    Accounts without a complete journal read are excluded, since their missing pages cannot be determined.
    """
    reads = materialize_lookup(get_latest_reads(validated_responses))
    return entries(
        labels.added_to(
            filter_opening_trades_by_coverage(
                fills, validated_responses, reads, journaled=False
            )
        )
    )


def filter_opening_trades_by_coverage(
    fills: FillTables, validated_responses: DataFrame, reads: DataFrame, journaled: bool
) -> DataFrame:
    """Return opening trades with a matching page if ``journaled`` is true, otherwise those without one.

    Only accounts in ``reads`` are included. A page matches every trade with the same asset, side and entry second.
    """
    account_fills = {
        market: join_skewed(table, reads, ["account_id"], "left_semi")
        for market, table in fills.items()
    }
    key_exprs = {
        "asset": F.col("instrument"),
        "side": side_label("contract_type", "side"),
        "entry_date": utc_text("trade_ts"),
    }
    join_key = ["account_id", *(f"page_{name}" for name in key_exprs)]
    pages = extract_pages(filter_replies_by_reads(validated_responses, reads))
    page_keys = (
        with_properties(
            pages, **{f"page_{name}": ENTRY_PROPERTIES[name] for name in key_exprs}
        )
        .withColumn("page_entry_date", truncate_entry_date("page_entry_date"))
        .select(*join_key)
        .distinct()
    )
    trades = get_stored_trades(
        account_fills, also=[F.max("fill_id").alias("last_fill_id")]
    ).filter("opening")
    keyed_trades = trades.withColumns(
        {f"page_{name}": value for name, value in key_exprs.items()}
    )
    return join_skewed(
        keyed_trades, page_keys, join_key, "left_semi" if journaled else "left_anti"
    ).select(*trades.columns)
