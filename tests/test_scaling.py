"""Test query scans, shuffles and recovery from task failures."""

import re
import shutil

import pytest
from pyspark import TaskContext

from fillbook.analytics.trips import build_round_trips
from fillbook.feeds.responses import validate_responses
from fillbook.jobs.history import update_ledger
from fillbook.jobs.journaling import Journaler
from fillbook.markets import DERIVATIVES
from fillbook.operators.joins import BROADCAST_BYTES_CONF
from fillbook.operators.ordered import BLOCK_ROWS_CONF
from fillbook.plans import feeds, journaling, reports, trades
from fillbook.plans.inputs import LEDGER_PATH_CONF
from fillbook.runtime import materialize, session_settings
from fillbook.sources.tables import read_fills, read_table
from fillbook.trading.candidates import build_candidates
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=3)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (trades.closed_pnl_for_symbols, "In(symbol"),
        (trades.inverse_trades, "EqualTo(exec_type,Trade)"),
        (trades.linear_opening_fills, "EqualTo(exec_type,Trade)"),
        (trades.recent_spot_orders, "EqualTo(side,BUY)"),
        (reports.price_bars, "In(exec_type"),
        (feeds.primary_account, "EqualTo(feed,accounts)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, folder, query, pushed):
    filters = re.findall(
        r"PushedFilters: (.*), ReadSchema", get_physical_plan(query(spark, folder))
    )
    assert any(pushed in scan for scan in filters)


def test_report_prunes_unused_columns(spark, folder):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(reports.price_bars(spark, folder))
    )
    assert len(read_schemas) == 3
    assert not re.search(
        "order_id|exec_fee|commission|exec_value|cross_seq|landed_ts",
        " ".join(read_schemas),
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (trades.open_positions, 1),
        (trades.linear_opening_fills, 1),
        (trades.inverse_trades, 2),
        (reports.price_bars, 3),
        (journaling.derivative_candidates, 4),
    ],
)
def test_shuffle_count_does_not_regress(spark, folder, query, most):
    assert count_shuffles(query(spark, folder)) <= most


def test_candidates_scan_and_validate_bodies_once_without_shuffling_them(
    spark, folder, capsys
):
    build_candidates(
        validate_responses(read_table(spark, folder, "poll_responses"))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == plan.count("bad_json") == 1
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(("block", "has_long_polls"), [("50000", False), ("5", True)])
def test_materialized_polls_yield_same_candidates_and_only_large_polls_add_shuffles(
    spark, folder, block, has_long_polls
):
    validated_df = materialize(
        validate_responses(read_table(spark, folder, "poll_responses"))
    )
    with session_settings(
        spark, {BROADCAST_BYTES_CONF: "8192", BLOCK_ROWS_CONF: block}
    ):
        candidates_df = build_candidates(validated_df, stored=True)
    assert count_shuffles(candidates_df) == 2 + has_long_polls * count_shuffles(
        build_candidates(validated_df)
    )
    assert (
        collect_sorted_rows(candidates_df)
        == collect_sorted_rows(build_candidates(validated_df))
        != []
    )


def test_ledger_backed_report_avoids_one_shuffle(spark, folder, tmp_path):
    from_fills_df = reports.price_bars(spark, folder)
    with session_settings(
        spark,
        {
            LEDGER_PATH_CONF: update_ledger(
                spark, read_fills(spark, folder), str(tmp_path)
            ).path
        },
    ):
        assert (
            count_shuffles(reports.price_bars(spark, folder))
            == count_shuffles(from_fills_df) - 1
        )


def fail_first_task_attempts(df):
    """Return the rows unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(fail_after_last_batch, df.schema)


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_do_not_change_running_totals(spark, folder):
    fills = read_fills(spark, folder, DERIVATIVES)
    retried_df = build_round_trips(
        {market: fail_first_task_attempts(df) for market, df in fills.items()}
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(
        build_round_trips(fills)
    )


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/source")
    materialized_df = materialize(
        spark.read.parquet(f"{tmp_path}/source").repartition(3)
    )
    shutil.rmtree(tmp_path / "source")
    lineage = materialized_df.rdd.toDebugString().decode()
    assert (
        materialized_df.count() == 10
        and "ReliableCheckpointRDD" in lineage
        and "Shuffled" not in lineage
    )
