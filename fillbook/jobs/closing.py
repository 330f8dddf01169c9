"""Daily close: merge landed polls into the fill history, update the ledger and restate the affected totals.

Each run persists its ledger changes before reporting or applying them. The next run first applies any
pending changes, so an interruption at any point causes no data loss or duplicates.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.feeds.responses import (
    validate_responses,
    with_arrival_period,
    prune_bodies,
)
from fillbook.functions.times import utc_date
from fillbook.jobs.history import FillHistory, LedgerTable
from fillbook.operators.filters import make_key_filter
from fillbook.operators.rows import conform_to_schema
from fillbook.runtime import cached, materialize, run_concurrently
from fillbook.sinks.quarantine import Quarantine
from fillbook.sinks.tables import AppendTable, VersionedTable, listing_once
from fillbook.sources.landing import read_landed_responses
from fillbook.sources.tables import FillTables
from fillbook.trading.history import (
    LEDGER_DAY_KEY,
    get_ledger_keys,
    build_ledger_rows,
    restate_daily_totals,
)

DAILY_TOTALS_SCHEMA = (
    "run_date date, account_id bigint, contract_type string, fill_date date, "
    "executions bigint, volume_usd double, fees_usd double, "
    "previous_executions bigint, previous_volume_usd double, previous_fees_usd double, restated boolean"
)


class DailyCloseTables:
    """The fill ``history``, its ``ledger``, and the daily ``totals`` added or restated by each run."""

    def __init__(self, spark: SparkSession, path: str, stored: FillTables) -> None:
        self.history = FillHistory(spark, f"{path}/history", stored)
        self.ledger = LedgerTable(spark, f"{path}/ledger")
        self.totals = AppendTable(spark, f"{path}/totals", DAILY_TOTALS_SCHEMA)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self._changes = VersionedTable(spark, f"{path}/changes")

    def open(self) -> None:
        """Recover an interrupted run or, on the first run, bootstrap the ledger from the current history."""
        if any(self.ledger.parts()):
            self._apply_changes()
        else:
            self.history.begin()
            self.ledger.upsert(
                build_ledger_rows(self.history.read(), have_copies=False)
            )

    @listing_once()
    def close(self, validated: DataFrame, run_date: date) -> None:
        """Process one day's validated responses. Call :meth:`open` first, so the ledger has all fills no poll changed.

        The ledger is read once, for the affected accounts and dates, to compute both the changes and the totals.
        """
        polled_fills = self.history.read_polled(among=self.history.merge(validated))
        polled_fills = {
            market: materialize(fills) for market, fills in polled_fills.items()
        }
        ledger_keys = materialize(get_ledger_keys(polled_fills))
        existing = materialize(self._days_of(ledger_keys))
        changes = self.ledger.changes_for(
            polled_fills, old=make_key_filter(ledger_keys)(existing)
        )
        self._changes.publish(
            changes.withColumn("run_date", F.lit(run_date)), self.ledger.next_number()
        )
        self._apply_changes(existing)

    def _days_of(self, df: DataFrame) -> DataFrame:
        """Read the ledger executions that match a row of ``df`` on ``LEDGER_DAY_KEY``."""
        return self.ledger.executions(among=df.select(*LEDGER_DAY_KEY).distinct())

    def _apply_changes(self, existing: DataFrame | None = None) -> None:
        """Apply pending changes. If given, ``existing`` must hold at least the executions of the affected dates."""
        run_number = self.ledger.next_number()
        if not (pending := self._changes.find(run_number)):
            return
        changes = self._changes.read_parts(pending)
        if first_change := changes.select("run_date").first():
            totals = restate_daily_totals(
                self._days_of(changes) if existing is None else existing, changes
            )
            totals = totals.withColumn("run_date", F.lit(first_change.run_date))
            self.totals.append(
                conform_to_schema(
                    totals, DAILY_TOTALS_SCHEMA, restated="fill_date < run_date"
                ),
                run_number,
            )
        self.ledger.upsert(changes.drop("run_date"), run_number)


def close_days(
    spark: SparkSession,
    landing_path: str,
    stored: FillTables,
    output_path: str,
    landed_since: datetime | None = None,
) -> DailyCloseTables:
    """Run the daily close for each UTC date on which polls finished landing, oldest first. Reruns are idempotent."""
    tables = DailyCloseTables(spark, output_path, stored)
    responses = validate_responses(
        read_landed_responses(spark, landing_path, landed_since=landed_since)
    )
    with cached(
        prune_bodies(responses, [market.feed for market in stored])
    ) as validated:
        dated_responses, *_ = run_concurrently(
            spark,
            lambda: with_arrival_period(validated, "run_date", utc_date("landed_ts")),
            lambda: tables.quarantine.add_responses(validated),
            tables.open,
        )
        for run_date in sorted(
            dated_responses.agg(F.collect_set("run_date")).first()[0]
        ):
            tables.close(
                dated_responses.filter(F.col("run_date") == run_date).drop("run_date"),
                run_date,
            )
    return tables
