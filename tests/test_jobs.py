"""Test the output and idempotency of batch jobs other than the journal job. All input is synthetic."""

import json
from datetime import date

import pytest

from fillbook.feeds.responses import validate_responses
from fillbook.jobs import databases, history, intake
from fillbook.journal.pages import current_pages
from fillbook.journal.structure import build_wide_table
from fillbook.markets import INVERSE, LINEAR, SPOT
from fillbook.sinks.tables import AppendTable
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


def test_load_feeds_is_idempotent_and_preserves_unparsed_and_extra_fields(
    spark, tmp_path
):
    polls = [
        make_response("positions", [{"symbol": "BTCUSD", "leverage": 10}]),
        make_response("positions", [{"symbol": "BTC-C"}], contract_type="options"),
        make_response("linear_fills", [make_fill(price="1,250.5", note="new")]),
        make_response("spot_fills", [make_spot_fill(), make_spot_fill(order_id=None)]),
        make_response("closed_pnl", [{"symbol": "BTCUSD", "pnl": "0.10"}]),
        make_response("inverse_fills", [], status=429),
    ]
    write_landing_file(tmp_path / "landing", polls * 2)
    for _ in range(2):
        output = intake.load_feeds(spark, f"{tmp_path}/landing", f"{tmp_path}/out")

    def collect_feed(feed, *columns):
        return collect_sorted_rows(output.tables[feed].read(), *columns)

    assert collect_feed("positions", "extra") == [([("leverage", "10")],)]
    assert collect_feed("linear_fills", "exec_price", "unparsed", "extra['note']") == [
        (None, [("exec_price", "1,250.5")], "new")
    ]
    assert collect_feed("closed_pnl", "record['pnl']") == [("0.10",)]
    assert collect_feed("spot_fills", "pos") == [(0,)]
    assert collect_sorted_rows(output.quarantine.responses.read(), "reason") == [
        ("bad_status",),
        ("unknown_contract_type",),
    ]
    assert collect_sorted_rows(output.quarantine.records.read(), "reason") == [
        ("missing_field",),
        ("unknown_contract_type",),
    ]


def test_large_response_is_loaded_without_truncation(spark, tmp_path):
    length = 21_000_000
    write_landing_file(
        tmp_path / "landing",
        [make_response("linear_fills", [make_fill(note="x" * length)])],
    )
    output = intake.load_feeds(
        spark, f"{tmp_path}/landing", f"{tmp_path}/out", [LINEAR.feed]
    )
    assert collect_sorted_rows(
        output.tables[LINEAR.feed].read(), "length(extra['note'])"
    ) == [(length,)]


def test_strict_load_fails_on_unparseable_amount_before_writing(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        [
            make_response(
                "spot_fills", [make_spot_fill(), make_spot_fill(commission="free")]
            )
        ],
    )
    with pytest.raises(intake.UnreadableAmountError, match="free"):
        intake.load_feeds(
            spark, f"{tmp_path}/landing", f"{tmp_path}/out", [SPOT.feed], strict=True
        )
    assert not (tmp_path / "out").exists()


def test_each_response_is_accepted_or_quarantined_once_with_its_raw_body(
    spark, tmp_path
):
    valid = make_response("accounts", [])
    malformed = make_response("accounts", [], body=' {"accounts": [é')
    write_landing_file(tmp_path / "landing", [valid, valid, malformed, malformed])
    for _ in range(2):
        quarantine = intake.screen_responses(
            spark, f"{tmp_path}/landing", f"{tmp_path}/out"
        )
    assert collect_sorted_rows(quarantine.responses.read(), "body", "recovered") == [
        (malformed["body"], True)
    ]
    assert collect_sorted_rows(
        AppendTable(spark, f"{tmp_path}/out/accepted").read(), "body"
    ) == [(valid["body"],)]


def test_merge_fills_is_idempotent(spark, tmp_path):
    unchanged_fill = make_fill(0)
    updated_fill = make_fill(1, exec_fee="0.1")
    new_fill = make_fill(2)
    polls_df = frame(
        spark,
        "poll_responses",
        make_inverse_poll(5, [updated_fill])
        + make_inverse_poll(10, [new_fill, {**updated_fill, "exec_fee": "0.2"}]),
    )
    existing_fills = {
        INVERSE: frame(
            spark, INVERSE.feed, [unchanged_fill, unchanged_fill, updated_fill]
        )
    }
    merged = history.merge_fills(polls_df, existing_fills, str(tmp_path))
    first_run_rows = collect_sorted_rows(
        merged.read()[INVERSE], "fill_id", "exec_fee", "* EXCEPT (fill_id, exec_fee)"
    )
    assert [fee for _, fee in sorted(row[:2] for row in first_run_rows)] == [
        "0",
        "0.2",
        "0",
    ]
    actions = collect_sorted_rows(merged.sightings.read(), "fill_id", "action")
    assert actions == [
        (updated_fill["fill_id"], "updated"),
        (new_fill["fill_id"], "inserted"),
    ]

    with stopped_at(INVERSE.feed):
        history.merge_fills(polls_df, existing_fills, str(tmp_path))
    history.merge_fills(polls_df, existing_fills, str(tmp_path))
    assert (
        collect_sorted_rows(
            merged.read()[INVERSE],
            "fill_id",
            "exec_fee",
            "* EXCEPT (fill_id, exec_fee)",
        )
        == first_run_rows
    )


def test_merge_state_is_idempotent(spark, tmp_path):
    polls_df = frame(spark, "poll_responses", make_inverse_poll(5, [make_fill()]))
    table = history.merge_state(
        polls_df,
        frame(spark, "last_logged", [(2, "CB_X", at_minute(0), None)]),
        str(tmp_path),
    )
    history.merge_state(polls_df, table.read(), str(tmp_path))
    assert collect_sorted_rows(table.read(1).drop("action")) == collect_sorted_rows(
        table.read(0).drop("action")
    )
    assert collect_sorted_rows(table.read(1), "action") == [("kept",), ("kept",)]


def test_late_arriving_fills_are_added_to_earlier_ledger_dates_once(spark, tmp_path):
    day1_fill = make_fill(0)
    day2_fill = make_fill(1440)
    late_fill = make_fill(1, landed_ts=at_minute(3000))
    history.update_ledger(
        spark,
        {LINEAR: frame(spark, LINEAR.feed, [day1_fill, day2_fill])},
        str(tmp_path),
    )
    all_fills = {
        LINEAR: frame(spark, LINEAR.feed, [day1_fill, day2_fill, late_fill, late_fill])
    }
    for landed_since in (at_minute(1000), None, at_minute(9000)):
        ledger = history.update_ledger(spark, all_fills, str(tmp_path), landed_since)
    assert collect_sorted_rows(ledger.read().groupBy("fill_date").count()) == [
        (date(2023, 1, 1), 2),
        (date(2023, 1, 2), 1),
    ]


def test_spot_fills_are_aggregated_into_orders_or_quarantined(spark, tmp_path):
    valid_fills = [make_spot_fill(), make_spot_fill(size=0), make_spot_fill(side="buy")]
    invalid_fills = [
        make_spot_fill(order_id=None),
        make_spot_fill(price="NaN"),
        make_spot_fill(sequence_timestamp="noon"),
    ]
    assert history.roll_up_spot_fills(
        frame(spark, SPOT.feed, valid_fills + invalid_fills), str(tmp_path)
    ).count() == len(valid_fills)
    assert collect_sorted_rows(AppendTable(spark, str(tmp_path)).read(), "fill_id") == [
        (fill["fill_id"],) for fill in invalid_fills
    ]


PROPERTIES = {
    "first": {
        "Notes": make_journal_property("string", "upper"),
        "a.b `c`": make_journal_property("checkbox", True),
    },
    "second": {
        "notes": make_journal_property("string", "lower"),
        "Notes": make_journal_property("number", 2),
        "page id": make_journal_property("url", "x"),
    },
    "third": {
        "Notes": make_journal_property("string", "more"),
        "Score": make_journal_property("formula", make_journal_property("number", 1.5)),
    },
}


def test_wide_table_has_a_column_for_every_page_property(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        [make_journal_response(PROPERTIES), make_journal_response({}, 5, status=502)],
    )
    pages, failed_reads = databases.read_back_journals(
        spark, f"{tmp_path}/landing", f"{tmp_path}/out"
    )
    wide_df = pages.read()
    values = {
        (row.page_id, field.metadata["property"]): row[field.name]
        for row in wide_df.collect()
        for field in wide_df.schema
        if field.metadata and row[field.name] is not None
    }
    assert values == {
        ("first", "Notes"): "upper",
        ("first", "a.b `c`"): True,
        ("second", "notes"): "lower",
        ("second", "Notes"): 2.0,
        ("second", "page id"): "unsupported",
        ("third", "Notes"): "more",
        ("third", "Score"): "1.5",
    }
    assert collect_sorted_rows(failed_reads.read()) == [(1, at_minute(5), 1)]


def test_wide_table_columns_cover_all_properties_and_are_independent_of_other_accounts(
    spark,
):
    def collect_wide_rows(*responses):
        wide_df = build_wide_table(
            current_pages(
                validate_responses(frame(spark, "journal_responses", responses))
            )
        )
        rows = wide_df.drop("account_id", "created_ts").toArrow().to_pylist()
        return {
            row.pop("page_id"): {
                name: value for name, value in row.items() if value is not None
            }
            for row in rows
        }

    many_properties = {
        "NOTES": make_journal_property("number", 0),
        **{f"p{n}": make_journal_property("number", n) for n in range(1, 520)},
    }
    combined_rows = collect_wide_rows(
        make_journal_response(PROPERTIES),
        make_journal_response({"wide": many_properties}, account_id=2),
    )
    assert sorted(combined_rows.pop("wide").values()) == list(range(520))
    assert combined_rows == collect_wide_rows(make_journal_response(PROPERTIES))


def test_load_quarantines_unknown_feeds_and_skips_unselected_feeds(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        [make_response("options", []), make_response("accounts", [], body="")],
    )
    output = intake.load_feeds(
        spark, f"{tmp_path}/landing", f"{tmp_path}/out", ["positions"]
    )
    assert collect_sorted_rows(
        output.quarantine.responses.read(), "feed", "reason"
    ) == [("options", "unknown_feed")]


def test_export_overwrites_previous_export(spark, tmp_path):
    databases.export_journals(
        frame(spark, "journal_responses", [make_journal_response({}, account_id=2)]),
        str(tmp_path),
    )
    latest_complete = make_journal_response(PROPERTIES, 5)
    responses = [
        make_journal_response({}),
        latest_complete,
        make_journal_response({}, 10),
        make_journal_response({}, 10, page=2, body=""),
    ]
    export = databases.export_journals(
        frame(spark, "journal_responses", responses), str(tmp_path)
    )
    assert collect_sorted_rows(export.read()) == [tuple(latest_complete.values())]


@pytest.mark.usefixtures("either_size")
def test_patch_journals_writes_new_version_and_reports_rejected_patches(
    spark, tmp_path
):
    original = {
        "A": make_journal_property("number", 1),
        "B": make_journal_property("number", 2),
        "C": make_journal_property("number", 3),
        "D": make_journal_property("number", 4),
    }
    changes = [
        {"A": {"name": "B"}},
        {"B": {"name": "spare"}},
        {"A": {"name": "B"}},
        {"spare": {"name": "A"}},
        {"C": None},
        {"C": {"select": {}}},
        {"gone": None},
        {"A": None, "B": None},
    ]
    patches = [
        (n, 1, at_minute(n), json.dumps({"properties": change}))
        for n, change in enumerate(changes)
    ]
    responses_df = frame(
        spark,
        "journal_responses",
        [
            make_journal_response({"p": original}),
            make_journal_response({"q": original}, account_id=2),
        ],
    )
    pages, _, rejected = databases.patch_journals(
        responses_df, frame(spark, "journal_patches", patches), str(tmp_path)
    )

    def read_properties(version):
        return {
            page_id: {name: json.loads(text) for name, text in raw_properties}
            for page_id, raw_properties in collect_sorted_rows(
                pages.read(version), "page_id", "properties"
            )
        }

    assert read_properties(0) == {"p": original, "q": original}
    assert read_properties(1) == {
        "p": {
            **original,
            "A": original["B"],
            "B": original["A"],
            "C": make_journal_property("select", None),
        },
        "q": original,
    }
    assert collect_sorted_rows(rejected.read(), "patch_id", "reason") == [
        (0, "name_taken"),
        (6, "name_absent"),
        (7, "malformed"),
    ]
