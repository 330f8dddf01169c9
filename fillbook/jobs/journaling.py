"""Journal job: turn landed polls into new journal entries and page creation requests.

Each run first persists its *decisions* as a write-ahead log: the entries to append, their target databases,
and the resulting state. It then writes the journal and commits the state last. Uncommitted decisions are
replayed at the start of the next run, so a failure at any point causes no data loss or duplicates, even if
new polls have landed or databases have been connected in the meantime.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.feeds.records import get_rejected_spot_fills, with_trading_records
from fillbook.feeds.responses import (
    validate_responses,
    select_replies_low_shuffle,
    prune_bodies,
)
from fillbook.journal.entries import (
    EntryLabels,
    addressed,
    entries,
    build_page_requests,
    find_unjournaled_entries,
)
from fillbook.journal.selections import TradeSelection, build_selected_entries
from fillbook.markets import MARKETS, SPOT, Market
from fillbook.runtime import materialize, run_concurrently
from fillbook.sinks.quarantine import Quarantine
from fillbook.sinks.tables import (
    ACCOUNT_CLUSTERING_OPTIONS,
    AppendTable,
    KeyedTable,
    TableOutOfSyncError,
    VersionedTable,
    listing_once,
    build_account_filter,
)
from fillbook.sources.landing import read_landed_responses
from fillbook.sources.schemas import JOURNAL_ENTRIES_SCHEMA, TABLE_SCHEMAS
from fillbook.sources.tables import FillTables
from fillbook.trading.candidates import build_candidates
from fillbook.trading.changes import STATE_COLUMNS, STATE_KEY, judged

# Each account's ``database_id``, or a callable that reloads them so a stream picks up new databases.
AccountsSource = DataFrame | Callable[[], DataFrame]

_TRADE_KEY = [
    "account_id",
    "contract_type",
    "asset",
    "trade_ref",
    "trade_side",
    "trade_ts",
]


class JournalTables:
    """The journal's output tables: ``entries``, the ``outbox`` of page requests, and ``undeliverable`` entries.

    If ``accounts`` is omitted, the outbox and undeliverable tables are not written.
    """

    def __init__(
        self, spark: SparkSession, path: str, accounts: AccountsSource | None = None
    ) -> None:
        self.entries = AppendTable(spark, f"{path}/entries", JOURNAL_ENTRIES_SCHEMA)
        self.outbox = AppendTable(
            spark,
            f"{path}/outbox",
            f"{JOURNAL_ENTRIES_SCHEMA}, payload string",
            file_format="json",
        )
        self.undeliverable = AppendTable(
            spark, f"{path}/undeliverable", JOURNAL_ENTRIES_SCHEMA
        )
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self._accounts = accounts

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add the current ``database_id`` of each row's account."""
        return addressed(
            df, self._accounts() if callable(self._accounts) else self._accounts
        )

    def append(self, new_entries: DataFrame, run_id: int) -> None:
        """Idempotently append a run's entries, as returned by :meth:`addressed`, to each output table."""
        run_concurrently(
            self.entries.spark,
            *(
                partial(table.append, df, run_id)
                for table, df in self._gains(new_entries)
            ),
        )

    def append_unlogged(self, trade_entries: DataFrame) -> DataFrame:
        """Append and return the entries for trades that are not yet in the journal."""
        writes = self._gains(materialize(self.addressed(trade_entries)))
        new_parts, *_ = run_concurrently(
            self.entries.spark,
            *(partial(table.append_new, df, _TRADE_KEY) for table, df in writes),
        )
        return self.entries.read_parts(new_parts)

    def redeliver(self) -> DataFrame:
        """Idempotently requeue undeliverable entries whose account now has a database; return the new outbox rows."""
        requests = build_page_requests(
            self.addressed(self.undeliverable.read().drop("database_id"))
        )
        return self.outbox.read_parts(
            self.outbox.append_new(requests, [*_TRADE_KEY, "poll_ts"])
        )

    def _gains(self, df: DataFrame) -> Iterator[tuple[AppendTable, DataFrame]]:
        yield self.entries, df
        if self._accounts is not None:
            yield self.outbox, build_page_requests(df)
            yield self.undeliverable, df.filter("database_id IS NULL")


class Journaler:
    """Processes whole polls into a journal, tracking each instrument's last logged trade under ``state``.

    ``last_logged`` is the initial state, used if none has been stored yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        journal: str,
        state: str,
        *,
        markets: Collection[Market] = MARKETS,
        accounts: AccountsSource | None = None,
        last_logged: DataFrame | None = None,
        labels: EntryLabels = EntryLabels(),
    ) -> None:
        self.spark = spark
        self.journal = JournalTables(spark, journal, accounts)
        self.last_logged = KeyedTable(
            spark,
            f"{state}/last_logged",
            STATE_KEY,
            TABLE_SCHEMAS["last_logged"],
            initial=last_logged,
            **ACCOUNT_CLUSTERING_OPTIONS,
        )
        self.checkpoint = f"{state}/checkpoint"
        self._decisions = VersionedTable(spark, f"{state}/decisions")
        self._markets = markets
        self._labels = labels

    @listing_once()
    def take(self, responses: DataFrame, batch: int | None = None) -> None:
        """Process whole polls in poll-time order, or in arrival order for a streaming ``batch``."""
        self._carry_out()
        if self.journal.entries.next_number("batch") > self.last_logged.next_number():
            raise TableOutOfSyncError(
                f"{self.journal.entries.path} was not written with state {self.last_logged.path}"
            )
        validated_responses = materialize(
            prune_bodies(
                with_trading_records(validate_responses(responses), self._markets), []
            )
        )
        quarantine = self.journal.quarantine

        def quarantine_spot_fills() -> None:
            rejected = get_rejected_spot_fills(
                select_replies_low_shuffle(validated_responses, SPOT.feed)
            )
            quarantine.add_records(validated_responses, {SPOT.feed: rejected}, batch)

        tasks = [
            partial(self._log, validated_responses, batch is not None),
            partial(quarantine.add_responses, validated_responses, batch=batch),
        ]
        run_concurrently(
            self.spark,
            *tasks,
            *([quarantine_spot_fills] if SPOT in self._markets else []),
        )

    def _log(self, validated_responses: DataFrame, in_arrival_order: bool) -> None:
        state = self.last_logged.read(narrow=build_account_filter(validated_responses))
        candidates = build_candidates(validated_responses, self._markets, stored=True)
        decisions = self._labels.added_to(judged(candidates, state, in_arrival_order))
        self._decisions.publish(
            self.journal.addressed(decisions), self.last_logged.next_number()
        )
        self._carry_out()

    def _carry_out(self) -> None:
        """Apply any uncommitted decisions: append their entries, then upsert the state."""
        run_id = self.last_logged.next_number()
        if pending := self._decisions.find(run_id):
            decisions = self._decisions.read_parts(pending)
            self.journal.append(
                entries(
                    decisions.filter("changed").select("*", "record.*"), "database_id"
                ),
                run_id,
            )
            self.last_logged.upsert(
                decisions.filter("is_newest").select(*STATE_COLUMNS), run_id
            )


def run_journal(
    spark: SparkSession,
    landing: str,
    journal: str,
    state: str,
    *,
    landed_since: datetime | None = None,
    until: datetime | None = None,
    markets: Collection[Market] = MARKETS,
    accounts: AccountsSource | None = None,
    last_logged: DataFrame | None = None,
    labels: EntryLabels = EntryLabels(),
) -> JournalTables:
    """Run one scheduled batch over the new polls in ``landing``, optionally only those made up to ``until``.

    ``landed_since`` skips files that earlier runs have processed. Overlapping with those runs is safe.
    """
    responses = read_landed_responses(spark, landing, landed_since=landed_since)
    if until is not None:
        responses = responses.filter((F.col("poll_ts") <= until) | F.isnull("poll_ts"))
    journaler = Journaler(
        spark,
        journal,
        state,
        markets=markets,
        accounts=accounts,
        last_logged=last_logged,
        labels=labels,
    )
    journaler.take(responses)
    return journaler.journal


def backfill_journal(
    fills: FillTables,
    journal_responses: DataFrame,
    journal: str,
    accounts: AccountsSource | None = None,
    labels: EntryLabels = EntryLabels(),
) -> DataFrame:
    """Append and return entries for opening trades that have no existing page or entry."""
    tables = JournalTables(journal_responses.sparkSession, journal, accounts)
    return tables.append_unlogged(
        find_unjournaled_entries(fills, validate_responses(journal_responses), labels)
    )


def journal_selections(
    spark: SparkSession,
    fills: FillTables,
    selections: Sequence[TradeSelection],
    journal: str,
) -> AppendTable:
    """Append entries for the selected trades to the journal's ``selected`` table, skipping existing ones."""
    table = AppendTable(spark, f"{journal}/selected")
    table.append_new(
        build_selected_entries(fills, selections),
        ["selection", "market", "exchange", *_TRADE_KEY],
    )
    return table
