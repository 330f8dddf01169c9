"""End-to-end tests that run every job through the CLI."""

import logging
import re
from pathlib import Path

import pytest

from fillbook.cli import main
from fillbook.plans.catalog import named_queries
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    at_minute,
    make_fill,
    make_inverse_poll,
    make_journal_response,
    write_landing_file,
    make_response,
    make_spot_fill,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    write_landing_file(
        input_dir / "polls",
        make_inverse_poll(5, [make_fill(0)]) + make_inverse_poll(10, [make_fill(7)]),
    )
    write_landing_file(
        input_dir / "polls", [make_response("accounts", [], account_id=2)]
    )
    write_landing_file(input_dir / "reads", [make_journal_response({"p": {}})])
    return write_tables(
        input_dir,
        inverse_fills=[make_fill(), make_fill(side=None)],
        journal_responses=[make_journal_response({"p": {}})],
        journal_patches=[
            (1, 1, at_minute(0), '{"properties": {"Mood": {"select": {}}}}')
        ],
        trader_accounts=[(1, "db")],
    )


@pytest.fixture(autouse=True)
def log_level_restored():
    yield
    logging.getLogger("fillbook").setLevel(logging.NOTSET)


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        (
            "journal --landing IN/polls --journal OUT --state OUT/state --until 2023-01-01T10:05",
            "entries",
            1,
        ),
        (
            "journal --landing IN/polls --journal OUT --state OUT/state --venue derivatives --catch-up",
            "entries",
            2,
        ),
        (
            "journal --landing IN/polls --journal OUT --state OUT/state --catch-up --max-files 1",
            "entries",
            2,
        ),
        ("backfill --tables IN --journal OUT", "entries", 1),
        ("stream new-fills --source IN/polls --output OUT --catch-up", "fills", 2),
        ("screen --landing IN/reads --output OUT --journals", "accepted", 1),
        (
            "load-feeds --landing IN/polls --output OUT --feeds positions",
            "positions",
            2,
        ),
        ("merge-fills --landing IN/polls --tables IN --output OUT", "inverse_fills", 4),
        ("close-days --landing IN/polls --tables IN --output OUT", "totals", 1),
        ("archive --landing IN/polls --output OUT", "", 5),
        ("validate-fills --tables IN --output OUT", "", 1),
        ("ledger --tables IN --output OUT", "", 1),
        ("read-journals --landing IN/reads --output OUT", "pages", 1),
        ("patch-journals --tables IN --output OUT", "definition", 1),
        ("query inverse_trades --tables IN --output OUT/result", "result", 1),
    ],
)
def test_command_writes_table_readable_as_plain_parquet(
    spark, inputs, tmp_path, command, table, rows
):
    args = command.split()
    main(
        [
            (
                arg.replace("OUT", str(tmp_path))
                if "OUT" in arg
                else arg.replace("IN", inputs)
            )
            for arg in args
        ]
    )
    assert spark.read.parquet(str(tmp_path / table)).count() == rows


def test_journals_are_exported_as_json_lines(spark, inputs, tmp_path):
    main(["export-journals", "--landing", f"{inputs}/reads", "--output", str(tmp_path)])
    assert spark.read.json(str(tmp_path)).count() == 1


def test_restored_responses_can_be_exported_and_obsolete_versions_are_listed(
    spark, inputs, tmp_path, capsys
):
    main(
        ["restore", "--tables", inputs, "--output", f"{tmp_path}/landing", "--journals"]
    )
    for _ in range(3):
        main(
            [
                "--quiet",
                "export-journals",
                "--landing",
                f"{tmp_path}/landing",
                "--output",
                f"{tmp_path}/export",
            ]
        )
    main(["obsolete", f"{tmp_path}/export"])
    (obsolete_path,) = capsys.readouterr().out.splitlines()
    assert (
        "part=0000000000-" in obsolete_path
        and spark.read.json(obsolete_path).count() == 1
    )


def test_redeliver_writes_outbox_entries_for_previously_unknown_account(
    spark, inputs, tmp_path
):
    empty_accounts_path = f"{write_tables(tmp_path / 'empty')}/trader_accounts.parquet"
    journal_args = ["--journal", f"{tmp_path}/journal"]
    main(
        [
            "journal",
            "--landing",
            f"{inputs}/polls",
            *journal_args,
            "--state",
            f"{tmp_path}/state",
            "--accounts",
            empty_accounts_path,
        ]
    )
    main(["redeliver", "--tables", inputs, *journal_args])
    assert spark.read.json(f"{tmp_path}/journal/outbox").count() == 2


def test_incremental_merges_are_visible_to_ledger_and_queries(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", inverse_fills=[make_fill(price=1)])
    history_dir = f"{tmp_path}/history"
    for day in (2, 3):
        write_landing_file(
            tmp_path / f"day{day}",
            make_inverse_poll(day * 1440, [make_fill(day * 1440, price=day)]),
        )
        main(
            [
                "merge-fills",
                "--landing",
                f"{tmp_path}/day{day}",
                "--tables",
                tables_dir,
                "--output",
                history_dir,
            ]
        )
    main(
        [
            "ledger",
            "--tables",
            tables_dir,
            "--history",
            history_dir,
            "--output",
            f"{tmp_path}/ledger",
        ]
    )
    main(
        [
            "query",
            "trade_history",
            "--tables",
            tables_dir,
            "--history",
            history_dir,
            "--output",
            f"{tmp_path}/trades",
        ]
    )
    for output in ("ledger", "trades"):
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{output}"), "price"
        ) == [(1,), (2,), (3,)]
    assert spark.read.parquet(f"{history_dir}/inverse_fills").count() == 3


@pytest.mark.parametrize(
    ("command", "table", "columns", "expected"),
    [
        (
            "query inverse_trades --symbols ETHUSD XRPUSD --output",
            "",
            "symbol",
            ("ETHUSD",),
        ),
        (
            "query inverse_trades --exec-type Liquidation --output",
            "",
            "exec_price",
            (7,),
        ),
        (
            "query linear_opening_fills --symbols ETHUSD --output",
            "",
            "symbol",
            ("ETHUSD",),
        ),
        ("query closed_pnl_for_symbols --symbols ETHUSD --output", "", "pnl_id", (2,)),
        ("query spot_orders --side SELL --output", "", "side", ("SELL",)),
        (
            "backfill --market Perps --exchange Desk --journal",
            "entries",
            "market exchange",
            ("Perps", "Desk"),
        ),
        (
            "journal-selected spot --side SELL --exchange Desk --journal",
            "selected",
            "side exchange",
            ("Short", "Desk"),
        ),
    ],
)
def test_filter_and_label_options_are_applied(
    spark, tmp_path, command, table, columns, expected
):
    fills = [
        make_fill(),
        make_fill(symbol="ETHUSD"),
        make_fill(price=7, exec_type="Liquidation"),
    ]
    tables_dir = write_tables(
        tmp_path,
        inverse_fills=fills,
        linear_fills=fills,
        spot_fills=[make_spot_fill(), make_spot_fill(side="SELL")],
        closed_pnl=[
            {"pnl_id": 1, "symbol": "BTCUSD"},
            {"pnl_id": 2, "symbol": "ETHUSD"},
        ],
        journal_responses=[make_journal_response({})],
    )
    main([*command.split(), f"{tmp_path}/out", "--tables", tables_dir])
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/{table}"), *columns.split()
        )
    ) == {expected}


def test_journal_applies_label_options(spark, inputs, tmp_path):
    path_args = [
        "--landing",
        f"{inputs}/polls",
        "--journal",
        str(tmp_path),
        "--state",
        f"{tmp_path}/state",
    ]
    main(["journal", *path_args, "--market", "Perps"])
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/entries"), "market", "exchange"
        )
    ) == {("Perps", "Bybit")}


def test_query_rejects_unsupported_option():
    with pytest.raises(SystemExit):
        main("query price_bars --tables a --side BUY".split())


def test_streaming_mode_rejects_landed_since_option():
    with pytest.raises(SystemExit):
        main(
            "journal --landing a --journal b --state c --catch-up --landed-since 2023-01-01".split()
        )


def test_queries_command_lists_every_query_with_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_documentation_lists_every_query():
    catalog = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", catalog, re.MULTILINE) == list(named_queries())
