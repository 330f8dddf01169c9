"""Test the generic operators against brute-force implementations, using random data with one hot key."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fillbook.operators import ordered
from fillbook.operators.components import connected_components
from fillbook.operators.joins import (
    BROADCAST_BYTES_CONF,
    DEFAULT_BROADCAST_BYTES,
    join_skewed,
    materialize_lookup,
)
from fillbook.operators.ordered import ordered_groups
from fillbook.operators.overlap import find_connected_groups, find_overlapping_sets
from fillbook.operators.ranges import range_extremes
from fillbook.operators.roots import find_roots
from fillbook.operators.temporal import (
    SWEEP_ORDER,
    as_of_join,
    sum_active,
    filter_probes,
    build_sweep_events,
)
from fillbook.runtime import session_settings
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import frame

KEYS = ["hot"] * 6 + [None, None, "a", "b"]


@pytest.mark.usefixtures("either_size")
def test_running_aggregates_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), seq, rng.choice([None, None, -3, 1, 2, 8]))
        for seq in range(300)
    ] + [("lone", 0, 1)]
    expected, seen = [], defaultdict(list)
    for key, seq, value in rows:
        previous_values = [v for v in seen[key] if v is not None]
        seen[key].append(value)
        non_null = [v for v in seen[key] if v is not None]
        aggregates = (
            (sum(non_null), min(non_null), max(non_null), non_null[-1])
            if non_null
            else (None,) * 4
        )
        size = sum(row_key == key for row_key, _, _ in rows)
        expected.append(
            (
                key,
                seq,
                value,
                len(seen[key]),
                size,
                *aggregates,
                previous_values[-1] if previous_values else None,
            )
        )

    rng.shuffle(rows)
    groups = ordered_groups(
        frame(spark, "key string, turn int, value int", rows), ["key"], ["turn"]
    ).running(
        place=ordered.row_number(),
        size=ordered.group_size(),
        total=ordered.running_sum("value"),
        lowest=ordered.running_min("value"),
        highest=ordered.running_max("value"),
        latest=ordered.last_non_null("value"),
        previous=ordered.previous_non_null("value"),
    )
    assert_same_rows(collect_sorted_rows(groups.rows()), expected)


def test_skewed_group_is_split_even_when_all_sort_keys_tie(spark):
    df = spark.range(30_000).selectExpr("if(id < 10000, -1, id) AS key", "0 AS turn")
    with session_settings(spark, {ordered.BLOCK_ROWS_CONF: "500"}):
        groups = ordered_groups(df, ["key"], ["turn"]).running(
            place=ordered.row_number()
        )
    assert (
        groups.frame.groupBy(*groups.partition).count().agg(F.max("count")).first()[0]
        < 1500
    )
    assert collect_sorted_rows(groups.rows().filter("key = -1"), "place") == [
        (row_number,) for row_number in range(1, 10_001)
    ]


@pytest.mark.usefixtures("either_size")
def test_chained_aggregates_share_one_shuffle(spark):
    with session_settings(spark, {BROADCAST_BYTES_CONF: str(DEFAULT_BROADCAST_BYTES)}):
        groups = ordered_groups(
            spark.range(200).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
        chained_df = (
            groups.running(total=ordered.running_sum("id"))
            .running(peak=ordered.running_max("total"))
            .rows()
        )
    assert get_physical_plan(chained_df).count("Exchange hashpartitioning") == 1


def test_block_boundaries_and_summaries_with_long_strings_are_not_broadcast(spark):
    df = spark.range(200).selectExpr("repeat('k', 5000) AS key", "id")
    with session_settings(
        spark, {ordered.BLOCK_ROWS_CONF: "5", BROADCAST_BYTES_CONF: "4000"}
    ):
        result_df = (
            ordered_groups(df, ["key"], ["id"])
            .running(before=ordered.previous_non_null("key"))
            .rows()
        )
    assert "Broadcast" not in get_physical_plan(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_preserve_decimal_scale_across_blocks(spark):
    increment = Decimal("1e-16")
    df = frame(
        spark,
        "key int, turn int, value decimal(37,16)",
        [(1, seq, increment) for seq in range(1, 100)],
    )
    totals_df = (
        ordered_groups(df, ["key"], ["turn"])
        .running(total=ordered.running_sum("value"))
        .rows()
    )
    assert collect_sorted_rows(totals_df, "turn", "total") == [
        (seq, seq * increment) for seq in range(1, 100)
    ]


@pytest.mark.usefixtures("either_size")
def test_recurrence_matches_brute_force_across_arrow_batches(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(KEYS),
            seq,
            rng.choice([0.0, 0.5, 0.99, 1.0, 1.0, 1.0]),
            rng.random(),
        )
        for seq in range(400)
    ]
    expected, state = [], defaultdict(float)
    for key, seq, scale, shift in rows:
        state[key] = scale * state[key] + shift
        expected.append((seq, state[key]))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        groups = ordered_groups(
            frame(spark, "key string, turn int, scale double, shift double", rows),
            ["key"],
            ["turn"],
        )
        assert_same_rows(
            collect_sorted_rows(
                groups.recurrence("x", F.col("scale"), F.col("shift")).rows(),
                "turn",
                "x",
            ),
            expected,
        )


@pytest.mark.usefixtures("either_size")
def test_as_of_join_matches_latest_fact_at_or_before_probe_time(spark):
    rng = random.Random(3)
    facts = [(rng.choice(KEYS), rng.randrange(5, 40), value) for value in range(120)]
    probes = [
        (rng.choice([*KEYS, "no facts"]), rng.randrange(45), probe_id)
        for probe_id in range(120)
    ]
    expected = [
        (
            key,
            time,
            probe_id,
            max(
                ((t, v) for k, t, v in facts if k == key and t <= time),
                default=(0, None),
            )[1],
        )
        for key, time, probe_id in probes
    ]
    joined_df = as_of_join(
        frame(spark, "key string, time int, number int", probes),
        frame(spark, "key string, time int, value int", facts),
        ["key"],
        "time",
        "value",
        ties=["value"],
    )
    assert_same_rows(collect_sorted_rows(joined_df), expected)


@pytest.mark.usefixtures("either_size")
def test_sweep_line_sums_active_intervals(spark):
    rng = random.Random(4)
    facts = [
        (rng.choice(KEYS), start, start + rng.randrange(6), rng.randrange(9))
        for start in rng.choices(range(30), k=90)
    ]
    probes = [(key, time) for key in ("hot", "a", None) for time in range(-1, 37)]
    expected = [
        (k, t, sum(v for key, start, end, v in facts if key == k and start <= t <= end))
        for k, t in probes
    ]
    events_df = build_sweep_events(
        frame(spark, "key string, time int", probes),
        F.col("time"),
        frame(spark, "key string, first int, last int, value int", facts),
        F.col("first"),
        F.col("last"),
    )
    totals_df = (
        ordered_groups(events_df, ["key"], SWEEP_ORDER)
        .running(total=sum_active("value"))
        .rows()
    )
    assert_same_rows(
        collect_sorted_rows(filter_probes(totals_df), "key", "time", "total"), expected
    )


def test_range_extremes_over_intervals_of_varying_length(spark):
    rng = random.Random(5)
    boundaries = [
        sign * (64**level + offset)
        for sign in (1, -1)
        for level in range(4)
        for offset in (-1, 0, 1)
    ]
    facts = [
        ("k", point, rng.randrange(1000))
        for point in boundaries + [rng.randint(-300_000, 300_000) for _ in range(300)]
    ]
    intervals = sorted(
        {
            (key, start, end)
            for key in "kx"
            for start in boundaries
            for end in boundaries
            if start <= end
        }
    )
    expected = []
    for key, start, end in intervals:
        values = [
            value for k, point, value in facts if k == key and start <= point <= end
        ]
        expected.append(
            (
                key,
                start,
                end,
                len(values),
                min(values, default=None),
                max(values, default=None),
            )
        )
    extremes_df = range_extremes(
        frame(spark, "key string, first bigint, last bigint", intervals),
        frame(spark, "key string, at bigint, value int", facts),
        ["key"],
    )
    assert_same_rows(collect_sorted_rows(extremes_df), expected)


@pytest.mark.usefixtures("either_size")
def test_roots_are_found_per_key(spark):
    values = {
        "hot": [n / 10 for n in range(1, 60)],
        "small": [2.0],
        "on the grid": [1.0],
    }
    df = frame(
        spark,
        "key string, value double",
        [(key, value) for key in values for value in values[key]],
    )
    brackets_df = frame(
        spark,
        "key string, low double, high double, terms int",
        [(k, -4.0, 4.0, len(v)) for k, v in values.items()],
    )
    roots = dict(
        collect_sorted_rows(
            find_roots(df, brackets_df, ["key"], lambda x: F.exp(x) - F.col("value"))
        )
    )
    assert roots == pytest.approx(
        {key: math.log(sum(v) / len(v)) for key, v in values.items()}, abs=1e-10
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = range(100, 300)
    star = range(500, 560)
    pair = (7, -7)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair[::-1],
        (900, 900),
    ]
    members = defaultdict(set)
    components_df = connected_components(frame(spark, "a bigint, b bigint", edges))
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(pair),
        set(chain),
        set(star),
        {900},
    ]


def test_size_estimates_do_not_compound_across_iterations(spark):
    components_df = connected_components(
        spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        len(
            str(
                components_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 100
    )


@pytest.fixture
def sets_near_the_limit():
    rng = random.Random(6)
    sets = [
        set(
            rng.sample(
                range(1000), rng.choice([2, 3, 5, 14, 15, 16, 20, 21, 40, 75, 76, 200])
            )
        )
        for _ in range(60)
    ]
    for source in rng.choices(sets, k=90):
        size = rng.choice([3, 6, 15, 16, 30, 80])
        target_overlap = max(3, math.ceil(max(size, len(source)) / 5)) - rng.randrange(
            2
        )
        shared_tokens = set(
            rng.sample(sorted(source), min(target_overlap, len(source), size))
        )
        sets.append(
            shared_tokens
            | set(rng.sample(range(1000, 10**6), size - len(shared_tokens)))
        )
    return [tokens | {-1} if rng.random() < 0.4 else tokens for tokens in sets] + [
        sets[0],
        sets[70],
    ] * 3


def brute_force_overlaps(sets):
    pairs = combinations(enumerate(sets), 2)
    return {
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) >= max(3, len(left) / 5, len(right) / 5)
    }


def make_tokens_df(spark, sets):
    return frame(
        spark,
        "id int, token int",
        [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens],
    )


@pytest.mark.usefixtures("either_size")
def test_overlapping_sets_match_brute_force(spark, sets_near_the_limit):
    expected = brute_force_overlaps(sets_near_the_limit)
    members_df, pairs_df, _ = find_overlapping_sets(
        make_tokens_df(spark, sets_near_the_limit), min_shared=3, one_in=5
    )
    ids = defaultdict(list)
    for set_id, profile in collect_sorted_rows(members_df, "id", "profile"):
        ids[profile].append(set_id)
    actual = [
        pair for member_ids in ids.values() for pair in combinations(member_ids, 2)
    ]
    actual += [
        (min(x, y), max(x, y))
        for a, b in collect_sorted_rows(pairs_df, "a", "b")
        for x in ids[a]
        for y in ids[b]
    ]
    assert len(expected) > 40
    assert sorted(actual) == sorted(expected)


def test_sets_with_identical_shared_tokens_collapse_to_one_profile(spark):
    tokens_df = spark.range(5_000).selectExpr(
        "id", "explode(array(-1, -2, -3, id)) AS token"
    )
    members_df, pairs_df, dense_groups_df = find_overlapping_sets(
        tokens_df, min_shared=3, one_in=5
    )
    assert collect_sorted_rows(members_df.select("profile", "twins").distinct()) == [
        (0, 4_999)
    ]
    assert pairs_df.isEmpty() and dense_groups_df.isEmpty()


@pytest.mark.usefixtures("either_size")
def test_tiled_comparison_matches_brute_force_degrees_and_groups(
    spark, sets_near_the_limit
):
    degrees, groups = defaultdict(int), {}
    for pair in brute_force_overlaps(sets_near_the_limit):
        merged = {member for node in pair for member in groups.get(node, [node])}
        groups |= dict.fromkeys(merged, merged)
        for node in pair:
            degrees[node] += 1

    overlaps = find_overlapping_sets(
        make_tokens_df(spark, sets_near_the_limit),
        min_shared=3,
        one_in=5,
        crowd_above=2,
    )
    assert not overlaps.pairs.isEmpty() and not overlaps.crowds.isEmpty()
    assert collect_sorted_rows(find_connected_groups(overlaps)) == [
        (n, min(groups[n]), len(groups[n]), degrees[n]) for n in sorted(degrees)
    ]


def test_near_duplicate_sets_are_grouped_without_materializing_pairs(spark):
    tokens_df = spark.range(1_500).selectExpr("id", "explode(sequence(1, 40)) AS token")
    overlaps = find_overlapping_sets(
        tokens_df.filter("pmod(xxhash64(id, token), 10) > 0"), min_shared=3, one_in=5
    )
    assert overlaps.pairs.isEmpty() and overlaps.crowds.count() < 5_000
    assert collect_sorted_rows(
        find_connected_groups(overlaps).drop("id").distinct()
    ) == [(0, 1_500, 1_499)]


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_below_size_threshold(spark, width, join):
    lookup_df = spark.range(100).selectExpr("id", f"repeat('x', {width}) AS text")
    with session_settings(spark, {BROADCAST_BYTES_CONF: "50000"}):
        assert join in get_physical_plan(
            spark.range(10**9).join(materialize_lookup(lookup_df), "id")
        )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    cluster_like_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, NULL, id) AS key", "id"
    )
    with session_settings(spark, cluster_like_settings):
        joined_df = join_skewed(
            df, df.groupBy("key").agg(F.avg("id").alias("mean")), ["key"]
        )
        above_mean_df = joined_df.groupBy("key").agg(F.expr("count_if(id > mean)"))
        assert dict(above_mean_df.collect())[None] == 45_000
    assert "skew=true" in get_physical_plan(above_mean_df)
