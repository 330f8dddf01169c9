"""Test that shuffle-reducing filters preserve results at any broadcast size limit. All input is synthetic."""

from datetime import date

import pytest

from fillbook.feeds.responses import with_arrival_period
from fillbook.functions.times import utc_date
from fillbook.operators.filters import (
    KeyBloomFilter,
    drop_sparse_duplicates,
    make_key_filter,
    sparse_left_join,
)
from fillbook.operators.joins import BROADCAST_BYTES_CONF, join_null_safe
from fillbook.operators.rows import first_per_key
from fillbook.runtime import session_settings
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at_minute, frame, make_response

KEY_COLUMNS = ["number", "name"]


@pytest.fixture(params=[0, 500, 1 << 20])
def any_room(request, spark):
    with session_settings(spark, {BROADCAST_BYTES_CONF: str(request.param)}):
        yield


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = KeyBloomFilter(spark.range(0, 20_000, 10))
    df = spark.range(20_000).selectExpr("int(id) AS id")
    passing_ids, failing_ids = (
        {n for (n,) in collect_sorted_rows(filter_fn(df))}
        for filter_fn in (bloom_filter.passing, bloom_filter.failing)
    )
    assert passing_ids >= set(range(0, 20_000, 10)) and len(passing_ids) < 2_300
    assert failing_ids == set(range(20_000)) - passing_ids


def test_prefiltered_joins_and_deduplication_match_unoptimized_results(spark, any_room):
    rows = [(n % 700 or None, f"k{n % 2}" if n % 5 else None, n) for n in range(1000)]
    df = frame(spark, "number bigint, name string, value int", rows + rows[:10])
    keys_df = df.filter("value % 7 = 0").select(*KEY_COLUMNS).distinct()
    lookup_df = keys_df.selectExpr("*", "true AS marked")
    assert collect_sorted_rows(make_key_filter(keys_df)(df)) == collect_sorted_rows(
        join_null_safe(df, keys_df, KEY_COLUMNS, "left_semi")
    )
    assert collect_sorted_rows(
        sparse_left_join(df, lookup_df, KEY_COLUMNS)
    ) == collect_sorted_rows(join_null_safe(df, lookup_df, KEY_COLUMNS, "left"))
    for predicate in ("value % 3 != 1", "value > 500", "value < 0"):
        expected = collect_sorted_rows(
            first_per_key(df.filter(predicate), KEY_COLUMNS, ["value"])
        )
        assert (
            collect_sorted_rows(
                drop_sparse_duplicates(df, KEY_COLUMNS, ["value"], predicate)
            )
            == expected
        )


def test_all_responses_in_a_poll_get_its_latest_arrival_date(spark, any_room):
    arrivals = [
        (0, at_minute(1)),
        (0, at_minute(1440)),
        (5, at_minute(5)),
        (10, None),
        (10, at_minute(10)),
        (15, None),
    ]
    rows = [
        make_response("accounts", [], minutes, landed_ts=landed_ts)
        for minutes, landed_ts in arrivals
    ]
    dated_df = with_arrival_period(
        frame(spark, "poll_responses", rows), "day", utc_date("landed_ts")
    )
    day1, day2 = date(2023, 1, 1), date(2023, 1, 2)
    day_by_response = dict(collect_sorted_rows(dated_df, "response_id", "day"))
    assert [day_by_response[row["response_id"]] for row in rows] == [
        day2,
        day2,
        day1,
        day1,
        day1,
        None,
    ]
