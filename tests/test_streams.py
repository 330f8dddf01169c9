"""The streams give the same tables however their input is cut into batches, and through stops."""

import time
from contextlib import closing
from datetime import timedelta
from decimal import Decimal

import pytest

from fillbook.markets import INVERSE, LINEAR, SPOT
from fillbook.plans import journaling, streams
from fillbook.sinks.tables import KeyedTable
from fillbook.sources import replay
from fillbook.sources.landing import stream_landed_responses
from fillbook.sources.tables import stream_table
from fillbook.streaming import polls, tables
from fillbook.streaming.copies import deduplicate_stream
from fillbook.streaming.runner import start
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.plans import get_physical_plan
from tests.support.tables import (
    append_to_table,
    at_minute,
    make_fill,
    make_inverse_poll,
    write_landing_file,
    make_response,
    make_spot_fill,
)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.mark.parametrize(
    ("query", "last_table", "after_writing"),
    [
        (streams.stream_snapshots, "spot_fills", False),
        (streams.stream_changed_trades, "changes", False),
        (streams.stream_new_fills, "fills", True),
        (streams.stream_position_changes, "state", False),
        (streams.stream_inverse_trades, "trades", True),
        (streams.stream_volume_windows, "windows", True),
        (streams.stream_exit_results, "exits", False),
    ],
)
def test_three_batches_with_a_stop_in_the_second(
    spark, awkward, monkeypatch, query, last_table, after_writing
):
    def replay_with_a_stop(start_stream, waves):
        with closing(waves):
            for wave, landing in enumerate(waves):
                if wave == 1:
                    with stopped_at(last_table, after_writing):
                        start_stream(landing, None).awaitTermination()
                else:
                    start_stream(landing, None).awaitTermination()

    monkeypatch.setattr(streams, "replay", replay_with_a_stop)
    monkeypatch.setattr(
        streams,
        "polls_in_waves",
        lambda *source: replay.polls_in_waves(*source, waves=3),
    )
    monkeypatch.setattr(
        streams,
        "tables_in_waves",
        lambda *source: replay.tables_in_waves(*source, waves=3),
    )
    assert assert_matches_sql(query(spark, awkward), query.__name__, awkward) > 0


class MergingOften(KeyedTable):
    """Every other upsert writes the table out in full."""

    def __init__(self, *args, **options):
        super().__init__(*args, **{**options, "merge_after": 1})


@pytest.mark.parametrize(
    "query",
    [
        journaling.stream_unified_journal,
        streams.stream_position_changes,
        streams.stream_volume_windows,
        streams.stream_exit_results,
    ],
)
def test_four_batches_with_a_merge_of_the_tables_in_the_third(
    spark, data_dir, monkeypatch, query
):
    folder = str(data_dir / "sf0.01")
    for module in ("fillbook.jobs.journaling", "fillbook.streaming.tables"):
        monkeypatch.setattr(f"{module}.KeyedTable", MergingOften)
    monkeypatch.setattr(
        journaling,
        "polls_in_waves",
        lambda *source: replay.polls_in_waves(*source, waves=4),
    )
    monkeypatch.setattr(
        streams,
        "tables_in_waves",
        lambda *source: replay.tables_in_waves(*source, waves=4),
    )
    assert assert_matches_sql(query(spark, folder), query.__name__, folder) > 0


def load(folder, **rows):
    for name in (INVERSE.feed, LINEAR.feed, SPOT.feed, "closed_pnl"):
        append_to_table(folder, name, rows.get(name, []))


def test_a_running_stream_picks_up_polls_as_they_land(spark, tmp_path):
    first, second = make_fill(0), make_fill(1)
    write_landing_file(tmp_path / "landing", make_inverse_poll(5, [first]))
    stream = polls.NewFillStream(spark, f"{tmp_path}/out")
    query = stream.start(f"{tmp_path}/landing", every=timedelta(seconds=0.2))
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path / "landing", make_inverse_poll(10, [second, first]))
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(stream.fills.read(), "fill_id", "poll_ts") == [
        (first["fill_id"], at_minute(5)),
        (second["fill_id"], at_minute(10)),
    ]


def test_a_fill_in_a_superseded_attempt_is_new_when_a_reply_lists_it(spark, tmp_path):
    glimpsed = make_fill(0)
    stream = polls.NewFillStream(spark, f"{tmp_path}/out")
    for minutes, attempts in {
        5: [[glimpsed], []],
        10: [[]],
        15: [[glimpsed]],
        20: [[glimpsed]],
    }.items():
        write_landing_file(
            tmp_path / "landing",
            [make_response("inverse_fills", listed, minutes) for listed in attempts],
        )
        stream.start(f"{tmp_path}/landing", every=None).awaitTermination()
    assert collect_sorted_rows(stream.fills.read(), "fill_id", "poll_ts") == [
        (glimpsed["fill_id"], at_minute(15))
    ]


def test_a_flood_of_copies_never_reaches_the_state_store_whose_keys_expire(
    spark, tmp_path
):
    def catch_up(fills):
        append_to_table(tmp_path, INVERSE.feed, fills)
        rows = stream_table(spark, str(tmp_path), INVERSE.feed).withWatermark(
            "landed_ts", "1 hour"
        )
        writer = (
            deduplicate_stream(rows, ["fill_id", "landed_ts"])
            .writeStream.format("noop")
            .trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
        query.awaitTermination()
        return [progress.stateOperators[0] for progress in query.recentProgress]

    flooded, *_ = catch_up([make_fill(0)] * 3000 + [make_fill(1)])
    assert (
        flooded.numRowsUpdated,
        flooded.customMetrics["numDroppedDuplicateRows"],
    ) == (2, 0)
    assert sum(state.numRowsRemoved for state in catch_up([make_fill(600)])) == 2


def test_batches_of_a_stateful_stream_are_written_with_adaptive_execution(
    spark, tmp_path
):
    plans = []

    def count_per_account(batch, _):
        counts = batch.groupBy("account_id").count()
        counts.collect()
        plans.append(get_physical_plan(counts))

    for minutes in range(2):
        write_landing_file(tmp_path / "landing", make_inverse_poll(minutes, []))
    responses = stream_landed_responses(
        spark, f"{tmp_path}/landing", max_files_per_batch=1
    )
    start(
        responses.dropDuplicates(["response_id"]),
        count_per_account,
        f"{tmp_path}/state",
        None,
    ).awaitTermination()
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True, True]


def test_an_old_snapshot_that_is_loaded_again_announces_nothing(spark, tmp_path):
    stream = tables.PositionChangeStream(spark, f"{tmp_path}/out")
    for minutes, size in ((0, "1"), (5, "2"), (0, "1"), (10, "2")):
        append_to_table(
            tmp_path,
            "position_snapshots",
            [(1, at_minute(minutes), "inverse", 0, "BTCUSD", "Buy", size, "9")],
        )
        stream.start(str(tmp_path), every=None).awaitTermination()
    assert collect_sorted_rows(stream.changes.read(), "poll_ts", "change") == [
        (at_minute(0), "entered"),
        (at_minute(5), "resized"),
    ]


def test_a_trade_counts_a_fill_once_however_late_it_or_its_copy_comes(spark, tmp_path):
    first = make_fill(0, cross_seq=7)
    late = make_fill(1, cross_seq=7, landed_ts=at_minute(500_000))
    stream = tables.InverseTradeStream(spark, f"{tmp_path}/out")
    for fills in ([first], [late, first]):
        load(tmp_path, inverse_fills=fills)
        stream.start(str(tmp_path), every=None).awaitTermination()
    assert collect_sorted_rows(
        stream.trades.read(), "fills", "quantity", "updated_ts"
    ) == [(2, 2, at_minute(500_000))]


def test_late_fills_go_aside_and_one_from_the_future_shuts_nothing_out(spark, tmp_path):
    future = make_fill(10**6, landed_ts=at_minute(0))
    on_time = make_fill(0, landed_ts=at_minute(60))
    late = make_fill(0, landed_ts=at_minute(60.001))
    stream = tables.VolumeWindowStream(spark, f"{tmp_path}/out")
    for fills in ([future], [on_time, late, future]):
        load(tmp_path, inverse_fills=fills)
        stream.start(str(tmp_path), every=None).awaitTermination()
    windows = collect_sorted_rows(stream.windows.read(), "window_start", "executions")
    assert windows[:4] == [(at_minute(start), 1) for start in (-45, -30, -15, 0)]
    assert [executions for _, executions in windows[4:]] == [1] * 4
    assert collect_sorted_rows(stream.late.read(), "fill_id") == [(late["fill_id"],)]


def test_an_exit_shows_as_unmatched_until_its_result_comes(spark, tmp_path):
    early = make_fill(0, order_id="o", closed_size=1)
    late = make_fill(1, order_id="o", closed_size=1, landed_ts=at_minute(9000))
    order = {
        "account_id": 1,
        "contract_type": "inverse",
        "symbol": "BTCUSD",
        "order_id": "o",
    }
    result = {**order, "pnl_id": 5, "pnl": Decimal(1), "closed_ts": at_minute(30)}
    stream = tables.ExitResultStream(spark, f"{tmp_path}/out")
    seen = []
    for rows in (
        {"inverse_fills": [early]},
        {"closed_pnl": [result]},
        {"inverse_fills": [late, early]},
    ):
        load(tmp_path, **rows)
        stream.start(str(tmp_path), every=None).awaitTermination()
        seen.append(collect_sorted_rows(stream.exits.read(), "pnl_id"))
    assert seen == [[(None,)], [(5,)], [(5,), (5,)]]


def test_exits_and_results_meet_across_midnight_whichever_comes_first(spark, tmp_path):
    position = {"account_id": 1, "contract_type": "inverse", "symbol": "BTCUSD"}
    fills = [
        make_fill(839, order_id=f"o{number}", closed_size=1) for number in range(2)
    ]
    results = [
        {
            **position,
            "order_id": f"o{number}",
            "pnl_id": number,
            "closed_ts": at_minute(841),
        }
        for number in range(2)
    ]
    stream = tables.ExitResultStream(spark, f"{tmp_path}/out")
    for closing, result in zip(fills, reversed(results)):
        load(tmp_path, inverse_fills=[closing], closed_pnl=[result])
        stream.start(str(tmp_path), every=None).awaitTermination()
    assert collect_sorted_rows(stream.exits.read(), "order_id", "pnl_id") == [
        ("o0", 0),
        ("o1", 1),
    ]


def test_a_load_that_is_days_behind_still_reaches_the_windows_or_the_late_table(
    spark, tmp_path
):
    stream = tables.VolumeWindowStream(spark, f"{tmp_path}/out")
    now = 3 * 1440
    behind = make_fill(0)
    late = make_fill(0, landed_ts=at_minute(61))
    for fills in ([make_fill(now)], [make_fill(now + 1)], [behind, late, behind]):
        load(
            tmp_path,
            inverse_fills=fills,
            linear_fills=fills,
            spot_fills=[make_spot_fill(now)],
        )
        stream.start(str(tmp_path), every=None).awaitTermination()
    assert collect_sorted_rows(stream.windows.read(), "sum(executions) / 4") == [(9,)]
    assert (
        collect_sorted_rows(stream.late.read(), "fill_id") == [(late["fill_id"],)] * 2
    )
