"""Tests for slot table balance and stability, and for shard assignment."""

from collections import Counter

import pytest

from fillbook.llm import queries
from fillbook.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.llm.support import assert_clashing_columns_kept, frame, with_clashing_columns
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan


def test_allocates_slots_in_proportion_to_shard_weights():
    assert set(Counter(build_slot_table(100)).values()) == {655, 656}
    assert Counter(build_slot_table({7: 1, 9: 3}, 101)) == {7: 25, 9: 76}


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_slot_table(100)
    after = build_slot_table({shard: 1 for shard in range(100) if shard != 40})
    assert sum(old != new for old, new in zip(before, after) if old != 40) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [(0, 101), (102, 101), (3, 100), (3, 15_485_863), ({1: 0}, 101)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_rows_are_assigned_by_slot_and_written_to_their_shard_partition(
    spark, tmp_path
):
    rows = [
        *((n, "text") for n in range(200)),
        (5, "text"),
        (None, None),
        (None, "x" * 2_000_000),
        (-1, ""),
    ]
    docs_df = with_clashing_columns(frame(spark, rows))
    sharded_df = assign_shards(
        docs_df.selectExpr("*", "'old' AS shard", "'old' AS SLOT"), ["doc_id"], 4, 101
    )
    assignments = collect_sorted_rows(sharded_df, "doc_id", "slot", "shard")
    slot_table = build_slot_table(4, 101)
    assert len(assignments) == len(rows)
    assert len(set(assignments)) == len({doc_id for doc_id, _ in rows})
    assert all(shard == slot_table[slot] for _, slot, shard in assignments)
    assert_clashing_columns_kept(sharded_df.drop("slot", "shard"), docs_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    partition_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert collect_sorted_rows(partition_df, "doc_id", "slot", "2") == [
        row for row in assignments if row[2] == 2
    ]


def test_document_shards_query_has_no_shuffle_or_python_execution(spark, data_dir):
    sharded_df = queries.document_shards(spark, str(data_dir / "sf0.01"))
    assert len(sharded_df.collect()) == 1000
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "RDD", "hashpartitioning")
    )
