"""Queries that transform polls into journal entries.

Queries that run a job write its output tables to a new scratch folder, then read them back.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from fillbook.jobs.databases import rebuild_state
from fillbook.jobs.history import merge_state
from fillbook.jobs.journaling import (
    Journaler,
    JournalTables,
    backfill_journal,
    journal_selections,
    run_journal,
)
from fillbook.journal.entries import EntryLabels, get_open_position_entries
from fillbook.journal.selections import TradeSelection
from fillbook.markets import DERIVATIVES, MARKETS, SPOT, Market
from fillbook.operators.rows import conform_to_schema
from fillbook.plans.inputs import read_checked_polls
from fillbook.runtime import new_scratch_path
from fillbook.sources.replay import landed, polls_in_waves
from fillbook.sources.tables import read_fills, read_table
from fillbook.streaming.polls import JournalStream
from fillbook.streaming.runner import replay
from fillbook.trading.candidates import build_candidates

ENTRY_SCHEMA = "name string, asset string, entry_price double, entry_date string, side string, market string, exchange string"
RECORD_SCHEMA = """trade_ref string, side string, price double, quantity double, exec_value double, fee double,
    trade_ts timestamp"""

_POLLED_ENTRY_SCHEMA = (
    f"account_id bigint, poll_ts timestamp, contract_type string, {ENTRY_SCHEMA}"
)
_STATE_SCHEMA = (
    f"account_id bigint, state_key string, poll_ts timestamp, {RECORD_SCHEMA}"
)
_TRADE_ENTRY_SCHEMA = """account_id bigint, contract_type string, asset string, trade_ref string, trade_side string,
    trade_ts timestamp, entry_price double, entry_date string, side string"""

DESK_SELECTIONS = (
    TradeSelection("inverse", exec_type="Liquidation", labels=EntryLabels("Forced")),
    TradeSelection(
        "usdt_perp",
        ["ZORVUSDT", "QUAMUSDT"],
        labels=EntryLabels("Perpetuals", "Desk A"),
    ),
    TradeSelection("spot", side="SELL", labels=EntryLabels(exchange="Desk B")),
    TradeSelection("inverse", ["ZORVUSD"]),
)


def derivative_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest opening trade for each symbol with an open position, per complete poll."""
    return conform_to_schema(
        build_candidates(read_checked_polls(spark, folder), DERIVATIVES),
        f"account_id bigint, poll_ts timestamp, contract_type string, symbol string, {RECORD_SCHEMA}",
        symbol="instrument",
    )


def spot_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest buy order for each spot product, per complete poll."""
    return conform_to_schema(
        build_candidates(read_checked_polls(spark, folder), [SPOT]),
        """account_id bigint, poll_ts timestamp, product_id string, trade_ref string,
        price double, quantity double, fee double, trade_ts timestamp""",
        product_id="instrument",
    )


def derivative_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build the derivatives journal, with an entry whenever an open symbol's latest opening trade changes."""
    return conform_to_schema(
        _run_batch_journal(spark, folder, DERIVATIVES).entries.read(),
        _POLLED_ENTRY_SCHEMA,
    )


def spot_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build the spot journal, with an entry whenever a product's latest buy order changes."""
    return conform_to_schema(
        _run_batch_journal(spark, folder, [SPOT]).entries.read(), _POLLED_ENTRY_SCHEMA
    )


def unified_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build one journal of new trades from both venues, with each entry's target database."""
    journal = _run_batch_journal(
        spark, folder, MARKETS, read_table(spark, folder, "trader_accounts")
    )
    return conform_to_schema(
        journal.entries.read(), f"{_POLLED_ENTRY_SCHEMA}, database_id string"
    )


def encode_journal_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the journal outbox, with a page creation request for each entry that has a target database."""
    journal = _run_batch_journal(
        spark, folder, MARKETS, read_table(spark, folder, "trader_accounts")
    )
    return conform_to_schema(
        journal.outbox.read(),
        """account_id bigint, poll_ts timestamp, contract_type string, asset string, database_id string,
        entry_price double, entry_date string, side string, exchange string, payload string""",
    )


def stream_derivative_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build the derivatives journal by streaming polls in arrival order. Late polls may be ignored."""
    return conform_to_schema(
        _run_streaming_journal(spark, folder, DERIVATIVES).entries.read(),
        _POLLED_ENTRY_SCHEMA,
    )


def stream_spot_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build the spot journal by streaming polls in arrival order."""
    return conform_to_schema(
        _run_streaming_journal(spark, folder, [SPOT]).entries.read(),
        _POLLED_ENTRY_SCHEMA,
    )


def stream_unified_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build one journal for both venues by streaming polls in arrival order."""
    journal = _run_streaming_journal(
        spark, folder, MARKETS, read_table(spark, folder, "trader_accounts")
    )
    return conform_to_schema(
        journal.entries.read(), f"{_POLLED_ENTRY_SCHEMA}, database_id string"
    )


def upsert_last_logged(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert polled trades into the last-logged state, marking each row as inserted, replaced or kept."""
    responses = read_table(spark, folder, "poll_responses")
    state = read_table(spark, folder, "last_logged")
    merged = merge_state(responses, state, new_scratch_path(spark, "state")).read()
    return conform_to_schema(
        merged.select("*", "record.*"), f"{_STATE_SCHEMA}, action string"
    )


def position_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journal entry for each currently open derivative position."""
    snapshots = read_table(spark, folder, "position_snapshots")
    fills = read_fills(spark, folder, DERIVATIVES)
    return conform_to_schema(
        get_open_position_entries(snapshots, fills),
        f"account_id bigint, contract_type string, {ENTRY_SCHEMA}",
    )


def journal_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill opening trades that polling never journaled and return the appended entries."""
    responses = read_table(spark, folder, "journal_responses")
    appended_entries = backfill_journal(
        read_fills(spark, folder), responses, new_scratch_path(spark, "journal")
    )
    return conform_to_schema(
        appended_entries, f"{_TRADE_ENTRY_SCHEMA}, exchange string"
    )


def journal_selected_trades(
    spark: SparkSession,
    folder: str,
    selections: Sequence[TradeSelection] = DESK_SELECTIONS,
) -> DataFrame:
    """Build entries for trades filtered by instrument, execution type or side, using caller-supplied labels."""
    table = journal_selections(
        spark, read_fills(spark, folder), selections, new_scratch_path(spark, "journal")
    )
    return conform_to_schema(
        table.read(),
        f"selection int, {_TRADE_ENTRY_SCHEMA}, market string, exchange string",
    )


def rebuild_last_logged(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the last-logged state from the journals and compare it with the stored state."""
    responses = read_table(spark, folder, "journal_responses")
    stored_state = read_table(spark, folder, "last_logged")
    rebuilt_state = rebuild_state(
        responses,
        read_fills(spark, folder),
        stored_state,
        new_scratch_path(spark, "state"),
    ).read()
    return conform_to_schema(
        rebuilt_state.filter("status != 'carried'").select("*", "record.*"),
        f"{_STATE_SCHEMA}, status string",
    )


def _run_batch_journal(
    spark: SparkSession,
    folder: str,
    markets: Collection[Market],
    accounts: DataFrame | None = None,
) -> JournalTables:
    journal_path = new_scratch_path(spark, "journal")
    state_path = new_scratch_path(spark, "state")
    last_logged = read_table(spark, folder, "last_logged")
    with landed(read_table(spark, folder, "poll_responses")) as landing:
        return run_journal(
            spark,
            landing,
            journal_path,
            state_path,
            markets=markets,
            accounts=accounts,
            last_logged=last_logged,
        )


def _run_streaming_journal(
    spark: SparkSession,
    folder: str,
    markets: Collection[Market],
    accounts: DataFrame | None = None,
) -> JournalTables:
    journal_path = new_scratch_path(spark, "journal")
    state_path = new_scratch_path(spark, "state")
    last_logged = read_table(spark, folder, "last_logged")
    journaler = Journaler(
        spark,
        journal_path,
        state_path,
        markets=markets,
        accounts=accounts,
        last_logged=last_logged,
    )
    replay(
        JournalStream(journaler).start,
        polls_in_waves(read_table(spark, folder, "poll_responses")),
    )
    return journaler.journal
