"""Tests for output tables and scratch storage."""

import logging
import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from fillbook import runtime
from fillbook.sinks.tables import (
    AppendTable,
    KeyedTable,
    TableOutOfSyncError,
    VersionedTable,
    build_account_filter,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import frame

SCHEMA = "key int, value string"


def failing(spark):
    return spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('made-up failure'), 'x') AS value"
    )


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.append(frame(spark, SCHEMA, [(1, "a")]), 0)
    table.append(frame(spark, SCHEMA, [(1, "again")]), 0)
    with pytest.raises(PySparkException):
        table.append(failing(spark), 1)
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(frame(spark, SCHEMA, [(2, "b")]), 1)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.read(before=1)) == [(1, "a")]


def test_batch_id_reset_raises_out_of_sync_error(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/appended")
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", ["key"])
    df = frame(spark, SCHEMA, [(1, "a")])
    for write in (append_table.append, keyed_table.upsert):
        write(df, 0)
        write(df, 1)
        with pytest.raises(TableOutOfSyncError):
            write(df, 0)


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append_new(frame(spark, SCHEMA, [(1, "a"), (None, "a")]), ["key"])
    table.append_new(frame(spark, SCHEMA, [(1, "b"), (None, "b"), (2, "b")]), ["key"])
    assert set(collect_sorted_rows(table.read())) == {(1, "a"), (None, "a"), (2, "b")}


def test_failed_publish_preserves_current_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(frame(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(PySparkException):
        table.publish(failing(spark))
    table.publish(table.read().selectExpr("key + 1 AS key", "value"))
    assert (collect_sorted_rows(table.read()), collect_sorted_rows(table.read(0))) == (
        [(2, "a")],
        [(1, "a")],
    )
    with pytest.raises(FileNotFoundError):
        table.read(5)


def test_upsert_results_are_consistent_across_merges(spark, tmp_path):
    expected = [{0: "initial", 9: "initial"}]
    initial_df = frame(spark, SCHEMA, expected[0].items())
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        SCHEMA,
        initial=initial_df,
        merge_after=2,
        cluster_by="value",
    )
    for batch_id in range(6):
        changes = {batch_id % 3: f"v{batch_id}", 5: f"v{batch_id}"}
        table.upsert(frame(spark, SCHEMA, changes.items()), batch_id)
        table.upsert(frame(spark, SCHEMA, [(5, "repeated")]), batch_id)
        expected.append(expected[-1] | changes)
    assert [
        dict(collect_sorted_rows(table.read(before=batch_id))) for batch_id in range(7)
    ] == expected
    assert collect_sorted_rows(
        table.read(narrow=lambda df: df.filter("key IN (1, 9)"))
    ) == [(1, "v4"), (9, "initial")]


def test_deleting_obsolete_parts_does_not_affect_recent_reads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, merge_after=1)
    for batch_id in range(5):
        table.upsert(frame(spark, SCHEMA, [(batch_id, "a")]), batch_id)
    obsolete_parts = table.obsolete_parts()
    assert [(part.number, part.kind) for part in obsolete_parts] == [
        (1, "changes"),
        (0, "full"),
    ]
    for part in obsolete_parts:
        shutil.rmtree(part.path)
    assert (
        table.read().count(),
        table.read(before=4).count(),
        table.next_number(),
    ) == (5, 4, 5)
    with pytest.raises(ValueError):
        table.obsolete_parts(keep=1)


def test_only_superseded_failed_appends_become_obsolete(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(3):
        table.append(frame(spark, SCHEMA, [(batch_id, "a")]), batch_id)
    with pytest.raises(PySparkException):
        table.append_new(failing(spark), ["key"])
    assert (
        not table.obsolete_parts()
    )  # The latest uncommitted append may still be running.
    retry_part = table.append_new(frame(spark, SCHEMA, [(7, "b")]), ["key"])
    (failed_part,) = table.obsolete_parts()
    assert failed_part.kind == "new" and failed_part != retry_part


def test_every_write_logs_row_count(spark, tmp_path, caplog):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = frame(spark, SCHEMA, [(1, "a"), (2, "b")])
    with caplog.at_level(logging.INFO, "fillbook"):
        first_part = table.append_new(df, ["key"])
        second_part = table.append_new(df, ["key"])
    assert caplog.messages == [
        f"wrote 2 rows to {first_part.path}",
        f"wrote 0 rows to {second_part.path}",
    ]


def test_scratch_storage_uses_directory_from_session_config(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    with runtime.temporary_folder(spark, "trial") as temp_uri:
        runtime.materialize(spark.range(3)).write.parquet(temp_uri)
        temp_dir = Path(urlparse(temp_uri).path)
        assert temp_dir.is_relative_to(shared_dir) and temp_dir.exists()
    assert not temp_dir.exists()
    assert not list(tmp_path.rglob("rdd-*"))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.new_scratch_path(cluster_session, "trial")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_compaction_preserves_rows_and_marks_small_parts_obsolete(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(7):
        table.append(frame(spark, SCHEMA, [(batch_id, "a")]), batch_id)
        if batch_id in (3, 6):
            table.compact()
    table.append(frame(spark, SCHEMA, [(6, "again")]), 6)
    table.append_new(frame(spark, SCHEMA, [(0, "again"), (7, "a")]), ["key"])
    assert collect_sorted_rows(table.read()) == [(key, "a") for key in range(8)]

    obsolete_parts = table.obsolete_parts()
    assert [(part.number, part.kind) for part in obsolete_parts] == [
        (batch_id, "batch") for batch_id in reversed(range(6))
    ]
    for part in obsolete_parts:
        shutil.rmtree(part.path)
    assert collect_sorted_rows(table.read()) == [(key, "a") for key in range(8)]


@pytest.mark.parametrize("accounts", [0, 2, 1500])
def test_account_filter_handles_any_number_of_accounts(spark, accounts):
    account_filter = build_account_filter(
        spark.range(accounts).selectExpr("id * 2 AS account_id")
    )
    assert account_filter(spark.range(4000).toDF("account_id")).count() == accounts
