"""Test reruns and failure recovery of the batch and streaming journal job. The malformed input is synthetic."""

import json
import os
from functools import partial
from unittest.mock import patch

import pytest

from fillbook.jobs.journaling import (
    Journaler,
    JournalTables,
    backfill_journal,
    run_journal,
)
from fillbook.markets import INVERSE, SPOT
from fillbook.plans import sql
from fillbook.plans.journaling import encode_journal_pages
from fillbook.runtime import matching_paths, session_settings
from fillbook.sinks.tables import TableOutOfSyncError
from fillbook.streaming.polls import JournalStream
from fillbook.trading.changes import judged
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.tables import (
    at_minute,
    make_fill,
    frame,
    make_inverse_poll,
    make_journal_response,
    write_landing_file,
    make_response,
    make_spot_fill,
    make_journal_property,
)

A = make_fill(-3, price=1)
B = make_fill(-2, price=2)
C = make_fill(-1, price=3)


@pytest.fixture
def accounts(spark):
    return frame(spark, "trader_accounts", [(1, "db"), (2, None)])


@pytest.fixture
def run(spark, tmp_path, accounts):
    paths = (str(tmp_path / name) for name in ("landing", "journal", "state"))
    return partial(run_journal, spark, *paths, markets=[INVERSE], accounts=accounts)


def collect_logged_entries(table):
    return collect_sorted_rows(table.read(), "poll_ts", "entry_price")


@pytest.mark.parametrize("table", ["decisions", "entries", "outbox", "last_logged"])
def test_recovers_from_any_write_failure_without_data_loss_or_duplicates(
    run, tmp_path, table
):
    write_landing_file(tmp_path / "landing", make_inverse_poll(0, [A]))
    with stopped_at(table):
        run()
    write_landing_file(
        tmp_path / "landing", make_inverse_poll(5, [A]) + make_inverse_poll(10, [B, A])
    )
    journal = run()
    assert (
        collect_logged_entries(journal.entries)
        == collect_logged_entries(journal.outbox)
        == [(at_minute(0), 1), (at_minute(10), 2)]
    )


def test_late_poll_after_failure_does_not_duplicate_entry(run, tmp_path):
    write_landing_file(tmp_path / "landing", make_inverse_poll(5, [A]))
    with stopped_at("last_logged"):
        run()
    write_landing_file(tmp_path / "landing", make_inverse_poll(0, [A]))
    assert collect_logged_entries(run().entries) == [(at_minute(5), 1)]


def test_run_with_mismatched_state_raises_out_of_sync_error(spark, run, tmp_path):
    write_landing_file(tmp_path / "landing", make_inverse_poll(0, [A]))
    run()
    with pytest.raises(TableOutOfSyncError):
        run_journal(
            spark,
            f"{tmp_path}/landing",
            f"{tmp_path}/journal",
            f"{tmp_path}/other-state",
        )


def test_incremental_run_reads_only_files_landed_since_cutoff(run, tmp_path):
    for minutes, account_id in ((0, 1), (60, 2)):
        path = write_landing_file(
            tmp_path / "landing", make_inverse_poll(minutes, [A], account_id=account_id)
        )
        os.utime(path, (at_minute(minutes).timestamp(),) * 2)
    assert run(landed_since=at_minute(90)).entries.read().isEmpty()
    assert collect_logged_entries(run(landed_since=at_minute(30)).entries) == [
        (at_minute(60), 1)
    ]
    assert collect_logged_entries(run(landed_since=at_minute(-30)).entries) == [
        (at_minute(0), 1),
        (at_minute(60), 1),
    ]


def test_invalid_input_is_quarantined_once_without_blocking_other_accounts(
    run, tmp_path
):
    write_landing_file(tmp_path / "landing", make_inverse_poll(0, [A]))
    write_landing_file(
        tmp_path / "landing",
        [
            make_response(
                "spot_fills",
                [make_spot_fill(), make_spot_fill(size="lots")],
                account_id=2,
            )
        ],
    )
    write_landing_file(
        tmp_path / "landing", make_inverse_poll(0, [A], account_id=3, body="<html>")
    )
    write_landing_file(
        tmp_path / "landing",
        [
            *make_inverse_poll(0, [A], account_id=4, contract_type="options"),
            '{"response_id": 9',
            "junk",
        ],
    )
    run(markets=[INVERSE, SPOT])
    journal = run(markets=[INVERSE, SPOT])

    assert collect_sorted_rows(journal.entries.read(), "account_id") == [(1,), (2,)]
    assert collect_sorted_rows(journal.outbox.read(), "account_id") == [(1,)]
    assert collect_sorted_rows(journal.undeliverable.read(), "account_id") == [(2,)]
    assert collect_sorted_rows(
        journal.quarantine.records.read(), "reason", "record['size']"
    ) == [("unreadable_amount", "lots")]
    reason_counts = dict(
        collect_sorted_rows(
            journal.quarantine.responses.read().groupBy("reason").count()
        )
    )
    assert reason_counts == {
        "bad_envelope": 2,
        "bad_json": 2,
        "unknown_contract_type": 1,
    }


def test_stream_replays_batch_idempotently_and_ignores_late_poll(
    spark, tmp_path, accounts
):
    def run_stream():
        journaler = Journaler(
            spark,
            f"{tmp_path}/journal",
            f"{tmp_path}/state",
            markets=[INVERSE],
            accounts=accounts,
        )
        JournalStream(journaler).start(
            str(tmp_path / "landing"), every=None
        ).awaitTermination()
        return journaler.journal

    write_landing_file(
        tmp_path / "landing",
        make_inverse_poll(0, [A])
        + make_inverse_poll(10, [A])
        + make_inverse_poll(0, [], account_id=2, status=500),
    )
    with stopped_at("last_logged", after_writing=True):
        run_stream()
    write_landing_file(
        tmp_path / "landing", make_inverse_poll(5, [B, A], landed_ts=at_minute(12))
    )
    write_landing_file(tmp_path / "landing", make_inverse_poll(15, [C, B, A]))
    journal = run_stream()
    assert (
        collect_logged_entries(journal.entries)
        == collect_logged_entries(journal.outbox)
        == [(at_minute(0), 1), (at_minute(15), 3)]
    )
    assert journal.quarantine.responses.read().count() == 2


def test_entries_are_redelivered_once_after_account_connects_a_database(
    spark, tmp_path
):
    database_by_account = {1: None}
    journaler = Journaler(
        spark,
        f"{tmp_path}/journal",
        f"{tmp_path}/state",
        markets=[INVERSE],
        accounts=lambda: frame(spark, "trader_accounts", database_by_account.items()),
    )
    journaler.take(frame(spark, "poll_responses", make_inverse_poll(0, [A])))
    assert journaler.journal.redeliver().isEmpty()

    database_by_account[1] = "db"
    journaler.take(frame(spark, "poll_responses", make_inverse_poll(5, [B, A])))
    assert collect_logged_entries(journaler.journal.outbox) == [(at_minute(5), 2)]
    assert [journaler.journal.redeliver().count() for _ in range(2)] == [1, 0]
    assert collect_logged_entries(journaler.journal.outbox) == [
        (at_minute(0), 1),
        (at_minute(5), 2),
    ]


def test_entry_is_not_lost_when_database_is_connected_between_failure_and_retry(
    spark, run, tmp_path
):
    write_landing_file(tmp_path / "landing", make_inverse_poll(0, [A], account_id=2))
    with stopped_at("undeliverable"):
        run()
    journal = run(accounts=frame(spark, "trader_accounts", [(2, "new")]))
    journal.redeliver()
    assert collect_logged_entries(journal.outbox) == [(at_minute(0), 1)]


def test_missing_price_is_serialized_as_explicit_null(run, tmp_path):
    write_landing_file(
        tmp_path / "landing", make_inverse_poll(0, [make_fill(exec_value=0)])
    )
    assert json.loads(run().outbox.read().first().payload)["properties"][
        "Entry Price"
    ] == {"number": None}


def test_backfill_appends_entries_without_a_matching_page_once(
    spark, tmp_path, accounts
):
    page = {
        "Asset": make_journal_property("select", {"name": "BTCUSD"}),
        "Side": make_journal_property("select", {"name": "Long"}),
        "Entry Date": make_journal_property(
            "date", {"start": "2023-01-01T09:57:00.000+00:00"}
        ),
    }
    fills = {
        INVERSE: frame(
            spark,
            INVERSE.feed,
            [A, B, make_fill(closed_size=1), make_fill(account_id=2)],
        )
    }
    backfill = partial(
        backfill_journal,
        fills,
        frame(spark, "journal_responses", [make_journal_response({"p": page})]),
        str(tmp_path),
        accounts,
    )
    assert collect_sorted_rows(backfill(), "entry_price") == [(2,)]
    assert backfill().isEmpty()
    journal = JournalTables(spark, str(tmp_path))
    assert (
        collect_logged_entries(journal.entries)
        == collect_logged_entries(journal.outbox)
        == [(None, 2)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("streaming", [False, True])
def test_very_large_trade_is_priced_without_blocking_other_accounts(
    spark, run, tmp_path, ansi, streaming
):
    large_fills = [
        make_fill(price=9999999999, exec_value=9999999999, cross_seq=1)
        for _ in range(120)
    ]
    write_landing_file(
        tmp_path / "landing",
        make_inverse_poll(5, large_fills) + make_inverse_poll(5, [A], account_id=2),
    )
    journaler = Journaler(
        spark, f"{tmp_path}/journal", f"{tmp_path}/state", markets=[INVERSE]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        if streaming:
            JournalStream(journaler).start(
                f"{tmp_path}/landing", None
            ).awaitTermination()
        else:
            run()
    assert collect_sorted_rows(
        journaler.journal.entries.read(), "account_id", "entry_price"
    ) == [(1, 9999999999), (2, 1)]


def test_batch_lists_each_table_once_and_reads_state_only_for_its_accounts(
    spark, tmp_path
):
    state_df = frame(
        spark,
        "last_logged",
        [
            (account_id, "BYBIT_BTCUSD", at_minute(-9), None)
            for account_id in range(1, 6)
        ],
    )
    journaler = Journaler(
        spark,
        f"{tmp_path}/journal",
        f"{tmp_path}/state",
        markets=[INVERSE],
        last_logged=state_df,
    )
    journaler.take(frame(spark, "poll_responses", make_inverse_poll(0, [A])), batch=0)
    with (
        patch(
            "fillbook.sinks.tables.matching_paths", wraps=matching_paths
        ) as matching_paths_spy,
        patch("fillbook.jobs.journaling.judged", wraps=judged) as judged_spy,
    ):
        journaler.take(
            frame(spark, "poll_responses", make_inverse_poll(5, [A], account_id=3)),
            batch=1,
        )
    patterns = [call.args[1] for call in matching_paths_spy.call_args_list]
    assert len(patterns) == len(set(patterns))
    assert collect_sorted_rows(judged_spy.call_args.args[1], "account_id") == [(3,)]
    assert journaler.last_logged.read().count() == 5
