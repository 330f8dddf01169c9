"""Jobs that update and validate the stored history."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.feeds.responses import validate_responses, select_replies_low_shuffle
from fillbook.markets import MARKETS, SPOT, Market
from fillbook.operators.filters import drop_sparse_duplicates, make_key_filter
from fillbook.operators.rows import first_per_key
from fillbook.runtime import materialize, session_settings, run_concurrently
from fillbook.sinks.tables import (
    ACCOUNT_CLUSTERING_OPTIONS,
    AppendTable,
    KeyedTable,
    TableFilter,
    VersionedTable,
)
from fillbook.sources.schemas import LEDGER_SCHEMA, MERGE_COLUMNS
from fillbook.sources.tables import MARKET_FILL_KEY, FillTables, get_merged_table
from fillbook.trading.candidates import build_candidates
from fillbook.trading.changes import merged_state
from fillbook.trading.fills import FILL_KEY, Ledger
from fillbook.trading.history import (
    LEDGER_KEY,
    diff_ledger_rows,
    get_ledger_keys,
    build_ledger_rows,
    merge_polled_fills,
    get_latest_polled_fills,
)
from fillbook.trading.trades import aggregate_spot_orders
from fillbook.trading.validation import find_invalid_fills

# Parquet has no statistics for the default timestamp type. Reads of polled fills need them to skip the initial load.
_TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def merge_state(
    responses: DataFrame, last_logged: DataFrame, output_path: str
) -> VersionedTable:
    """Merge polls into the last logged trades without journaling them, e.g. when onboarding an existing journal."""
    table = VersionedTable(responses.sparkSession, output_path)
    table.publish(
        merged_state(build_candidates(validate_responses(responses)), last_logged)
    )
    return table


class FillHistory:
    """The latest version of each fill per market, maintained by upserting polled fills.

    The history is initialized from the ``stored`` fills, and each merge builds on the previous one.
    ``sightings`` tracks the latest poll that returned each fill and the resulting ``action``, so a
    late-arriving poll cannot overwrite data confirmed by a newer one.
    """

    def __init__(self, spark: SparkSession, path: str, stored: FillTables) -> None:
        self.spark = spark
        self._path, self._stored = path, stored
        self.tables = {
            market: get_merged_table(
                spark, path, market.feed, _build_initial_history(df)
            )
            for market, df in stored.items()
        }
        schema = "contract_type string, account_id bigint, fill_id string, poll_ts timestamp, action string"
        self.sightings = KeyedTable(
            spark, f"{path}/sightings", FILL_KEY, schema, **ACCOUNT_CLUSTERING_OPTIONS
        )

    def begin(self) -> None:
        """Initialize empty tables with the deduplicated stored fills. The first merge does this automatically."""

        def initialize_table(market: Market) -> None:
            table = get_merged_table(self.spark, self._path, market.feed)
            if not any(table.parts()):
                table.upsert(
                    _with_null_merge_columns(
                        drop_sparse_duplicates(
                            self._stored[market], MARKET_FILL_KEY, ["landed_ts"]
                        )
                    )
                )

        with session_settings(self.spark, _TIMESTAMP_STATS_CONF):
            run_concurrently(
                self.spark,
                *(partial(initialize_table, market) for market in self.tables),
            )

    def read(self, among: DataFrame | None = None) -> FillTables:
        """Read each market's fills, optionally filtered to those matching ``among`` on account and fill ID."""
        return self._narrowed(
            (lambda df: df) if among is None else make_key_filter(among)
        )

    def read_polled(self, among: DataFrame) -> FillTables:
        """Read the fills that a poll inserted or updated and that match ``among`` on account and fill ID."""
        key_filter = make_key_filter(among)
        # A version with a null poll_ts is always a fill's oldest, so filtering it out cannot expose a stale version.
        return self._narrowed(lambda df: key_filter(df.filter("poll_ts IS NOT NULL")))

    def merge(self, validated: DataFrame) -> DataFrame:
        """Upsert new and changed fills from validated responses, and return the keys of all polled fills."""
        fill_responses = validated.filter(
            F.col("feed").isin([market.feed for market in self.tables])
        )
        polled_fills = materialize(
            get_latest_polled_fills(
                select_replies_low_shuffle(fill_responses), self.tables
            )
        )
        keys = polled_fills.select(*MARKET_FILL_KEY)
        approx_filter = make_key_filter(keys, exact=False)
        newer_fills = materialize(
            merge_polled_fills(
                polled_fills,
                self._narrowed(approx_filter),
                self.sightings.read(narrow=approx_filter),
            )
        )

        def upsert_fills(market: Market) -> None:
            changed_fills = newer_fills.filter(
                f"differs AND contract_type = '{market.contract_type}'"
            )
            canonical_names = {
                source_name: name for name, source_name in market.field_of.items()
            }
            fields = (
                F.col(canonical_names[source_name]).alias(source_name)
                for source_name in market.fields
            )
            self.tables[market].upsert(
                changed_fills.select("account_id", *fields, "landed_ts", *MERGE_COLUMNS)
            )

        run_concurrently(
            self.spark, *(partial(upsert_fills, market) for market in self.tables)
        )
        self.sightings.upsert(newer_fills.select(*FILL_KEY, "poll_ts", "action"))
        return keys

    def _narrowed(self, table_filter: TableFilter) -> FillTables:
        """Read filtered fills. Before the first write, stored fills are filtered ahead of the deduplication shuffle."""

        def read_fills(market: Market, table: KeyedTable) -> DataFrame:
            if any(table.parts()):
                return table.read(narrow=table_filter)
            return _build_initial_history(
                table_filter(_with_null_merge_columns(self._stored[market]))
            )

        return {
            market: read_fills(market, table) for market, table in self.tables.items()
        }


def merge_fills(
    responses: DataFrame, fills: FillTables, output_path: str
) -> FillHistory:
    """Merge polled fills into the history at ``output_path``, which is initialized from the stored ``fills``."""
    history = FillHistory(responses.sparkSession, output_path, fills)
    history.merge(validate_responses(responses))
    return history


def quarantine_faulty_fills(
    spark: SparkSession, fills: FillTables, output_path: str
) -> AppendTable:
    """Quarantine invalid stored fills along with their validation errors."""
    table = AppendTable(spark, output_path)
    table.append_new(find_invalid_fills(fills), FILL_KEY)
    return table


def roll_up_spot_fills(
    spot_fills: DataFrame, quarantine_path: str, side: str | None = None
) -> DataFrame:
    """Aggregate spot fills into orders, optionally for one side. Quarantine fills with missing or unparseable values."""
    is_unusable = "exists(faults, fault -> fault.problem IN ('missing', 'unreadable'))"
    rejected = find_invalid_fills({SPOT: spot_fills}).filter(is_unusable)
    AppendTable(spot_fills.sparkSession, quarantine_path).append_new(rejected, FILL_KEY)
    return aggregate_spot_orders(spot_fills, side)


class LedgerTable(KeyedTable):
    """Executions partitioned by fill date. A row with only its key set is a tombstone for a deleted execution."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            LEDGER_KEY,
            LEDGER_SCHEMA,
            merge_after=48,
            partition_by=["fill_date"],
        )

    def executions(self, among: DataFrame | None = None) -> DataFrame:
        """Read all executions, or only those matching ``among``, using its dates for partition pruning."""
        if among is None:
            return self.read().filter("side IS NOT NULL")
        among = materialize(among)
        partition_filter = F.col("fill_date").isin(
            among.agg(F.collect_set("fill_date")).first()[0]
        )
        key_filter = make_key_filter(among)
        return self.read(
            narrow=lambda df: key_filter(df.filter(partition_filter))
        ).filter("side IS NOT NULL")

    def changes_for(self, fills: FillTables, old: DataFrame | None = None) -> DataFrame:
        """Return the rows to upsert to bring the ledger in sync with ``fills``.

        Pass the executions matching the fills' :func:`get_ledger_keys` as ``old`` if they have already been read.
        """
        if not any(self.parts()):
            return build_ledger_rows(fills)
        old = self.executions(get_ledger_keys(fills)) if old is None else old
        return diff_ledger_rows(old, materialize(build_ledger_rows(fills)))


def update_ledger(
    spark: SparkSession,
    fills: FillTables,
    output_path: str,
    landed_since: datetime | None = None,
) -> LedgerTable:
    """Upsert new and revised executions into the ledger, partitioned by execution date.

    ``landed_since`` skips older fills and may overlap the previous run. Only the ledger partitions
    affected by the new fills are read.
    """
    ledger = LedgerTable(spark, output_path)
    if landed_since is not None:
        fills = {
            market: df.filter(F.col("landed_ts") >= landed_since)
            for market, df in fills.items()
        }
    ledger.upsert(ledger.changes_for(fills))
    return ledger


def read_ledger(
    spark: SparkSession, path: str, markets: Collection[Market] = MARKETS
) -> Ledger:
    """Read the markets' executions written by :func:`update_ledger`, for reports to use instead of the stored fills."""
    ledger = LedgerTable(spark, path)
    if not any(ledger.parts()):
        raise FileNotFoundError(f"there is no ledger in {path}")
    return Ledger(
        ledger.executions().filter(
            F.col("contract_type").isin([market.contract_type for market in markets])
        )
    )


def _build_initial_history(stored: DataFrame) -> DataFrame:
    return _with_null_merge_columns(
        first_per_key(stored, MARKET_FILL_KEY, ["landed_ts"])
    )


def _with_null_merge_columns(stored: DataFrame) -> DataFrame:
    return stored.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in MERGE_COLUMNS.items()}
    )
