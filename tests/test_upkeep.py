"""Tests for ledger, archive and journal maintenance jobs across reruns and interruptions. All input is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from fillbook.cli import main
from fillbook.jobs import databases, history
from fillbook.jobs.archive import archive_polls
from fillbook.jobs.closing import close_days
from fillbook.jobs.journaling import journal_selections
from fillbook.journal.entries import EntryLabels
from fillbook.journal.selections import TradeSelection
from fillbook.markets import INVERSE, LINEAR
from fillbook.plans.pages import close_journal_pages
from fillbook.sinks.tables import VersionedTable
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.tables import (
    at_minute,
    to_epoch_string,
    make_fill,
    frame,
    make_inverse_poll,
    make_journal_response,
    write_landing_file,
    make_response,
    make_journal_property,
    write_tables,
)

MINUTES_PER_DAY = 1440


def make_journal_page(start, side="Long", asset="BTCUSD", **extra_properties):
    select_properties = {
        "Asset": make_journal_property("select", {"name": asset}),
        "Side": make_journal_property("select", {"name": side}),
    }
    return {
        **select_properties,
        "Entry Date": make_journal_property("date", {"start": f"2023-01-01T{start}"}),
        **extra_properties,
    }


def test_late_poll_does_not_overwrite_fill_confirmed_by_newer_poll(spark, tmp_path):
    original_fill = make_fill(exec_fee="0.1")
    stored_fills = {INVERSE: frame(spark, INVERSE.feed, [original_fill])}
    for minutes, fee in ((10, "0.1"), (5, "0.2")):
        responses_df = frame(
            spark,
            "poll_responses",
            make_inverse_poll(minutes, [{**original_fill, "exec_fee": fee}]),
        )
        merged = history.merge_fills(responses_df, stored_fills, str(tmp_path))
    assert collect_sorted_rows(merged.read()[INVERSE], "exec_fee") == [("0.1",)]


@pytest.mark.parametrize(
    ("table", "after_writing"), [("sightings", False), ("totals", True)]
)
def test_daily_close_restates_revised_moved_and_voided_fills_once(
    spark, tmp_path, table, after_writing
):
    revised, moved, voided = (
        make_fill(0, quantity=quantity, price=10) for quantity in (1, 2, 4)
    )
    stored_fills = {INVERSE: frame(spark, INVERSE.feed, [revised, moved, voided])}
    updated_fills = [
        {**revised, "exec_fee": "0.5"},
        {**moved, "exec_time": to_epoch_string(at_minute(MINUTES_PER_DAY))},
        {**voided, "exec_qty": "0"},
    ]
    write_landing_file(
        tmp_path / "landing",
        [*make_inverse_poll(MINUTES_PER_DAY, updated_fills), "not an envelope"],
    )

    def run_daily_close():
        return close_days(
            spark, f"{tmp_path}/landing", stored_fills, f"{tmp_path}/books"
        )

    with stopped_at(table, after_writing):
        run_daily_close()
    books = run_daily_close()
    first_day = date(2023, 1, 1)
    second_day = date(2023, 1, 2)
    assert collect_sorted_rows(books.totals.read()) == [
        (second_day, 1, "inverse", first_day, 1, 1, 5, 3, 7, 0, True),
        (second_day, 1, "inverse", second_day, 1, 2, 0, 0, 0, 0, False),
    ]
    assert collect_sorted_rows(
        books.ledger.executions(), "fill_date", "quantity", "dollar_fee"
    ) == [(first_day, 1, 5), (second_day, 2, 0)]
    assert collect_sorted_rows(books.quarantine.responses.read(), "reason") == [
        ("bad_envelope",)
    ]


def test_late_poll_rewrites_only_its_archive_partition(spark, tmp_path):
    def run_archive():
        return archive_polls(spark, f"{tmp_path}/landing", f"{tmp_path}/archive")

    for response in (
        make_response("accounts", [], body="abc"),
        make_response("accounts", [], MINUTES_PER_DAY, body=None),
        "broken",
    ):
        write_landing_file(tmp_path / "landing", [response, response])
    archive = run_archive()
    write_landing_file(
        tmp_path / "landing",
        [
            make_response(
                "accounts",
                [],
                5,
                body="é",
                status=500,
                landed_ts=at_minute(3 * MINUTES_PER_DAY),
            )
        ],
    )
    with stopped_at("poll_date=2023-01-01"):
        run_archive()
    assert archive.read().count() == 3

    assert collect_sorted_rows(
        run_archive().manifest().filter("poll_date IS NOT NULL"),
        "* EXCEPT (account_id, feed)",
    ) == [
        (
            date(2023, 1, 1),
            2,
            2,
            at_minute(3 * MINUTES_PER_DAY),
            5,
            0xBA7816BF + 0x4A99557E,
        ),
        (date(2023, 1, 2), 1, 1, at_minute(MINUTES_PER_DAY), 0, 0),
    ]
    assert [
        archive.day(day).next_number()
        for day in ("2023-01-01", "2023-01-02", "undated")
    ] == [2, 1, 1]
    assert len(archive.read().inputFiles()) == 3


def test_pages_are_closed_once_by_round_trip_open_at_entry_time(spark, tmp_path):
    fills = [
        make_fill(0.01, "Buy", 2),
        make_fill(5, "Sell", 1, "1.00001"),
        make_fill(9, "Sell", 3, "1.00004"),
    ]
    pages = {
        "opening": make_journal_page("10:00:00"),
        "late": make_journal_page("10:09:01"),
        "still open": make_journal_page("10:09:00", "Short"),
        "done": make_journal_page(
            "10:00:00", **{"Exit Price": make_journal_property("number", 1)}
        ),
    }
    responses_df = frame(
        spark,
        "journal_responses",
        [make_journal_response(pages), make_journal_response({}, 5, status=502)],
    )
    for _ in range(2):
        outbox = databases.close_pages(
            responses_df, {LINEAR: frame(spark, LINEAR.feed, fills)}, str(tmp_path)
        )
    ((page_id, payload),) = collect_sorted_rows(outbox.read(), "page_id", "payload")
    expected_properties = {
        "Exit Price": {"number": 1.00002},
        "Exit Date": {"date": {"start": "2023-01-01T10:09:00"}},
    }
    assert (page_id, json.loads(payload)) == (
        "opening",
        {"properties": expected_properties},
    )
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/failed_reads").read(), "poll_ts"
    ) == [(at_minute(5),)]


def test_closed_pages_match_reference_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    assert assert_matches_sql(
        close_journal_pages(spark, tables_dir).drop("payload"), "page_exits", tables_dir
    )


def test_rebuilt_state_does_not_duplicate_or_skip_trades(spark, tmp_path):
    journaled_fill = make_fill(0)
    unjournaled_fill = make_fill(1, symbol="ETHUSD")
    record = (
        unjournaled_fill["cross_seq"],
        "Buy",
        100.0,
        Decimal(1),
        Decimal(1),
        Decimal(0),
        at_minute(1),
    )
    tables_dir = write_tables(
        tmp_path / "tables",
        inverse_fills=[journaled_fill, unjournaled_fill],
        journal_responses=[
            make_journal_response({"p": make_journal_page("10:00:00")}, 2)
        ],
        last_logged=[
            (1, "BYBIT_ETHUSD", at_minute(1), record),
            (2, "BYBIT_ETHUSD", at_minute(1), record),
        ],
    )
    main(["rebuild-state", "--tables", tables_dir, "--output", str(tmp_path)])
    rebuilt_state_df = spark.read.parquet(f"{tmp_path}/last_logged")
    assert collect_sorted_rows(
        rebuilt_state_df,
        "account_id",
        "state_key",
        "poll_ts",
        "record IS NULL",
        "status",
    ) == [
        (1, "BYBIT_BTCUSD", at_minute(2), False, "restored"),
        (1, "BYBIT_ETHUSD", at_minute(2), True, "not_in_journal"),
        (2, "BYBIT_ETHUSD", at_minute(1), False, "carried"),
    ]

    write_landing_file(
        tmp_path / "landing",
        make_inverse_poll(
            5, [journaled_fill, unjournaled_fill], held=["BTCUSD", "ETHUSD"]
        ),
    )
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("landing", "journal", "state")
    ]
    main(["journal", *path_args, "--last-logged", f"{tmp_path}/last_logged"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/journal/entries"), "asset"
    ) == [("ETHUSD",)]


def test_overlapping_selections_each_log_their_trades_once(spark, tmp_path):
    fills_by_market = {
        INVERSE: frame(
            spark, INVERSE.feed, [make_fill(closed_size=1), make_fill(symbol="ETHUSD")]
        )
    }
    selections = [
        TradeSelection(
            "inverse", ["BTCUSD", "BTCUSD"], labels=EntryLabels("Perps", "Desk")
        ),
        TradeSelection("inverse"),
    ]
    for _ in range(2):
        table = journal_selections(spark, fills_by_market, selections, str(tmp_path))
    assert collect_sorted_rows(
        table.read(), "selection", "asset", "market", "exchange"
    ) == [
        (1, "BTCUSD", "Perps", "Desk"),
        (2, "BTCUSD", "Cryptocurrency", "Bybit"),
        (2, "ETHUSD", "Cryptocurrency", "Bybit"),
    ]
    with pytest.raises(ValueError, match="contract type"):
        journal_selections(
            spark, fills_by_market, [TradeSelection("options")], str(tmp_path)
        )
