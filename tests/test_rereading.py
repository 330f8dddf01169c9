"""Test how often the jobs that process landed polls rescan the same rows. All input is synthetic."""

from datetime import date

from fillbook.feeds.responses import validate_responses
from fillbook.jobs.closing import DailyCloseTables
from fillbook.markets import INVERSE
from fillbook.plans import feeds
from fillbook.runtime import session_settings
from fillbook.streaming.polls import ChangedTradeStream, SnapshotStream
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import (
    at_minute,
    make_fill,
    frame,
    make_inverse_poll,
    make_response,
    make_spot_fill,
    write_tables,
)
from tests.support.traffic import measured

MINUTES_PER_DAY = 1440


def test_daily_close_scans_history_and_ledger_once_each(spark, tmp_path):
    stored_fills = [make_fill(account_id=1 + n % 50) for n in range(1000)]
    responses_df = validate_responses(
        frame(
            spark,
            "poll_responses",
            make_inverse_poll(MINUTES_PER_DAY, [{**stored_fills[0], "exec_qty": "3"}]),
        )
    )
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        close_tables = DailyCloseTables(
            spark,
            f"{tmp_path}/books",
            {INVERSE: frame(spark, INVERSE.feed, stored_fills)},
        )
        close_tables.open()
        with measured(spark, tmp_path / "log") as metrics:
            close_tables.close(responses_df, date(2023, 1, 2))
    assert collect_sorted_rows(
        close_tables.totals.read(), "executions", "volume_usd", "previous_volume_usd"
    ) == [(20, 22, 20)]
    assert metrics.rows_read < 2.5 * len(stored_fills)


def test_daily_close_skips_days_with_only_redelivered_fills(
    spark, tmp_path, as_if_large
):
    stored_fill = make_fill()
    new_fill = make_fill(1)
    next_day_fill = make_fill(MINUTES_PER_DAY)
    incomplete_fills = [
        make_fill(2, fill_id=None),
        make_fill(3, symbol=None),
        make_fill(4, exec_time=None),
        make_fill(5, side=None),
    ]
    first_poll = make_inverse_poll(
        10, [stored_fill, new_fill, new_fill, *incomplete_fills]
    )
    second_poll = make_inverse_poll(
        MINUTES_PER_DAY, [stored_fill, new_fill, next_day_fill, *incomplete_fills]
    )
    tables = {
        "poll_responses": [*first_poll, *first_poll, *second_poll],
        INVERSE.feed: [stored_fill, stored_fill, make_fill(6, quantity=None)],
    }
    input_dir = write_tables(tmp_path, **tables)
    assert (
        assert_matches_sql(
            feeds.daily_ledger_close(spark, input_dir), "daily_ledger_close", input_dir
        )
        == 2
    )


def test_reply_selection_is_shared_across_feeds_in_batch(spark, tmp_path, as_if_large):
    superseded_attempt, reply = (
        make_response("inverse_fills", [make_fill()] * count) for count in (1, 2)
    )
    untyped_responses = [
        make_response("positions", [{"symbol": "BTCUSD"}] * count, contract_type=None)
        for count in (1, 3)
    ]
    pnl_response = make_response("closed_pnl", [{"pnl": "1"}], contract_type="option")
    spot_response = make_response(
        "spot_fills", [make_spot_fill(), make_spot_fill(price=None)]
    )
    invalid_responses = [
        make_response("linear_fills", None, body=None),
        make_response("linear_fills", [make_fill()], account_id=None),
    ]
    responses_df = frame(
        spark,
        "poll_responses",
        [
            superseded_attempt,
            reply,
            reply,
            *untyped_responses,
            *untyped_responses,
            pnl_response,
            spot_response,
            *invalid_responses,
        ],
    )
    stream = SnapshotStream(spark, f"{tmp_path}/snapshots")
    with measured(spark, tmp_path / "log") as metrics:
        stream.take(responses_df, 0)
    assert (
        collect_sorted_rows(stream.feeds.tables["inverse_fills"].read(), "response_id")
        == [(reply["response_id"],)] * 2
    )
    assert collect_sorted_rows(
        stream.manifest.read().filter("account_id = 1"),
        "feed",
        "responses",
        "replies",
        "records",
    ) == [
        ("closed_pnl", 1, 1, 1),
        ("inverse_fills", 2, 1, 2),
        ("linear_fills", 1, 0, 0),
        ("positions", 2, 1, 3),
        ("spot_fills", 1, 1, 2),
    ]
    assert 0 < metrics.cache_scans <= 15


def test_batch_of_small_polls_is_sized_in_one_pass(spark, tmp_path, as_if_large):
    first_poll = make_inverse_poll(0, [make_fill()])
    second_poll = make_inverse_poll(5, [make_fill(5)])
    invalid_responses = [
        *make_inverse_poll(10, [make_fill(10)], body=None),
        *make_inverse_poll(15, [make_fill(15)], account_id=None),
    ]
    stream = ChangedTradeStream(spark, f"{tmp_path}/changes")
    scan_counts = []
    for batch_id, responses in enumerate(
        [[*first_poll, *first_poll, *invalid_responses], second_poll, []]
    ):
        with measured(spark, tmp_path / f"log-{batch_id}") as metrics:
            stream.take(frame(spark, "poll_responses", responses), batch_id)
        scan_counts.append(metrics.cache_scans)
    changes = collect_sorted_rows(stream.changes.read(), "version", "poll_ts", "change")
    assert changes == [(1, at_minute(0), "first"), (2, at_minute(5), "new_trade")]
    assert 0 < max(scan_counts) <= 6
