"""Validate sketches, numerical solvers and models against exact values, bisection and holdout data."""

import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fillbook.analytics import sketches
from fillbook.markets import LINEAR, SPOT
from fillbook.models import anomalies, segments, setups
from fillbook.plans import estimates, sql
from fillbook.plans.catalog import named_queries
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import collect_sorted_rows, run_duckdb_query
from tests.support.tables import make_fill, frame, make_spot_fill, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=3)


def run_exact_query(folder, query):
    columns, rows = run_duckdb_query(folder, query)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def ledger(folder):
    return run_exact_query(folder, sql.build_query_sql("fill_ledger"))


def assert_quantile(estimate, values, quantile, rank_error):
    sorted_values, size = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * size)
    high = math.ceil((quantile + rank_error) * size) + 1
    assert (
        sorted_values[max(low, 1) - 1] - 1e-6
        <= estimate
        <= sorted_values[min(high, size) - 1] + 1e-6
    )


def bisect(func, low, high):
    is_increasing = func(high) > 0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (low, mid) if (func(mid) > 0) == is_increasing else (mid, high)
    return low


def test_approx_active_accounts_are_within_tolerance(spark, folder, ledger):
    rows = collect_sorted_rows(estimates.approx_active_accounts(spark, folder))
    assert {(coin, day): count for coin, day, count, *_ in rows} == Counter(
        zip(ledger.coin, ledger.fill_date)
    )
    fills_by_coin = dict(list(ledger.groupby("coin")))
    for coin, day, _, *approx_counts in rows:
        for window_days, estimate in zip((1, 30), approx_counts):
            fills = fills_by_coin[coin]
            exact = fills.account_id[
                fills.fill_date.between(day - timedelta(days=window_days - 1), day)
            ].nunique()
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_fill_size_quantiles_are_within_half_a_percentile(spark, folder, ledger):
    values_by_instrument = ledger.groupby(
        ["contract_type", "instrument"]
    ).dollar_value.agg(list)
    rows = collect_sorted_rows(estimates.approx_fill_size_quantiles(spark, folder))
    assert len(rows) == len(values_by_instrument)
    for *group_key, count, p50, p90, p99, max_value in rows:
        values = values_by_instrument[tuple(group_key)]
        assert (count, max_value) == (len(values), pytest.approx(max(values)))
        for estimate, quantile in ((p50, 0.5), (p90, 0.9), (p99, 0.99)):
            assert_quantile(estimate, values, quantile, 0.005)


def test_landing_delays_are_within_a_fifth_of_a_percentile(spark, folder):
    fills = run_exact_query(folder, sql.build_query_sql("stored_fills")).dropna(
        subset="fill_ts"
    )
    delay_seconds = (fills.landed_ts - fills.fill_ts).dt.total_seconds()
    delays_by_group = delay_seconds.groupby(
        [fills.contract_type, fills.landed_ts.dt.date]
    ).agg(list)
    rows = collect_sorted_rows(estimates.approx_landing_delay(spark, folder))
    assert len(rows) == len(delays_by_group)
    for *group_key, count, late_count, p50, p99, max_delay in rows:
        delays = delays_by_group[tuple(group_key)]
        assert (count, late_count, max_delay) == (
            len(delays),
            sum(delay > 300 for delay in delays),
            pytest.approx(max(delays)),
        )
        assert_quantile(p50, delays, 0.5, 0.002)
        assert_quantile(p99, delays, 0.99, 0.002)


def test_finds_all_heavy_hitter_accounts(spark, folder, ledger):
    counts = Counter(zip(ledger.contract_type, ledger.instrument, ledger.account_id))
    totals = Counter(zip(ledger.contract_type, ledger.instrument))
    heavy_hitters = {
        tuple(key): (count, total)
        for *key, count, total in collect_sorted_rows(
            estimates.approx_heavy_accounts(spark, folder)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.02 * totals[key[:2]]
    } <= set(heavy_hitters)
    for key, (count, total) in heavy_hitters.items():
        assert (
            total == totals[key[:2]]
            and counts[key] >= 0.01 * total
            and abs(count - counts[key]) <= 0.01 * total
        )


def test_sketch_error_bounds_hold_when_input_exceeds_capacity(spark):
    num_rows, base_fill = 200_000, make_spot_fill()
    override_exprs = {
        "account_id": "if(id % 50 = 0, -1, if(id % 101 = 0, -2, id))",
        "fill_id": "string(id)",
        "size": "string(id + 1)",
    }
    columns = [
        (
            F.expr(override_exprs[name]).alias(name)
            if name in override_exprs
            else F.lit(value).alias(name)
        )
        for name, value in base_fill.items()
    ]
    fills = {SPOT: spark.range(num_rows, numPartitions=16).select(*columns)}

    [(account_id, count)] = collect_sorted_rows(
        sketches.find_heavy_hitter_accounts(fills), "account_id", "executions"
    )
    assert account_id == -1 and abs(count - num_rows / 50) <= 0.01 * num_rows
    assert sketches.estimate_active_accounts(fills).first().accounts == pytest.approx(
        0.97 * num_rows, rel=0.05
    )
    assert_quantile(
        sketches.estimate_fill_size_quantiles(fills).first().p90_usd / 100,
        range(1, num_rows + 1),
        0.9,
        0.002,
    )


def test_growth_optimal_stakes_match_bisection(spark, folder):
    trades = run_exact_query(
        folder,
        "SELECT DISTINCT * FROM closed_pnl WHERE avg_entry_price > 0 AND avg_exit_price > 0",
    )
    trade_returns = (trades.avg_exit_price / trades.avg_entry_price - 1).astype(
        float
    ) * trades.side.map({"Sell": 1, "Buy": -1})
    returns_by_account = {
        account_id: r.to_numpy()
        for account_id, r in trade_returns.dropna().groupby(trades.account_id)
        if len(r) >= 5
    }
    rows = collect_sorted_rows(estimates.growth_optimal_stake(spark, folder))
    assert [row[0] for row in rows] == sorted(returns_by_account)
    for account_id, *metrics in rows:
        r = returns_by_account[account_id]
        max_stake = min(10, 0.99 / -r.min()) if r.min() < 0 else 10

        def gradient(stake):
            return (r / (1 + stake * r)).sum()

        optimal_stake = (
            0
            if gradient(0) <= 0
            else (
                max_stake
                if gradient(max_stake) >= 0
                else bisect(gradient, 0, max_stake)
            )
        )
        assert metrics == pytest.approx(
            [
                len(r),
                max_stake,
                optimal_stake,
                np.exp(np.log1p(optimal_stake * r).mean()),
            ],
            rel=1e-8,
        )


def test_money_weighted_rates_are_roots_of_net_future_value(spark, folder, ledger):
    spot = ledger[ledger.contract_type == "spot"].sort_values(
        ["fill_ts", "fill_id", "account_id"]
    )
    signed_quantity = spot.quantity * spot.side.map({"buy": 1, "sell": -1})
    spot = spot.assign(
        flow=-signed_quantity * spot.price,
        worth=signed_quantity * spot.groupby("instrument").price.transform("last"),
        days=(spot.fill_ts.max() - spot.fill_ts).dt.total_seconds() / 86400,
    )
    rows = collect_sorted_rows(estimates.spot_money_weighted_return(spark, folder))
    assert {account_id: flow_count for account_id, flow_count, *_ in rows} == Counter(
        spot.account_id
    )
    for account_id, _, end_value, rate in rows:
        account_fills = spot[spot.account_id == account_id]

        def net_future_value(rate):
            compounded_flows = (
                Decimal(flow) * Decimal(rate * days).exp()
                for flow, days in zip(account_fills.flow, account_fills.days)
            )
            return Decimal(account_fills.worth.sum()) + sum(compounded_flows)

        assert end_value == pytest.approx(account_fills.worth.sum(), abs=1e-6)
        low, high = sorted((net_future_value(-0.05), net_future_value(0.05)))
        assert (rate is not None) == (low < -1e-6 and high > 1e-6)
        assert (
            rate is None
            or net_future_value(rate - 1e-7) * net_future_value(rate + 1e-7) <= 0
        )


def test_money_weighted_return_when_price_doubles_in_100_days(spark, tmp_path):
    fills = [
        make_spot_fill(0, price=100),
        make_spot_fill(100 * 1440, price=200, account_id=2),
    ]
    rates_df = estimates.spot_money_weighted_return(
        spark, write_tables(tmp_path, spot_fills=fills)
    )
    assert collect_sorted_rows(rates_df) == [
        (1, 1, 200, pytest.approx(math.log(2) / 100)),
        (2, 1, 200, None),
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, data_dir, size):
    traders = estimates.trader_segments(spark, str(data_dir / size)).toPandas()
    features = np.column_stack(
        [np.log(traders[["executions", "mean_usd", "per_day"]]), traders.spot_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(traders.segment) == set(range(5))
    squared_distances = np.array(
        [
            ((features - features[traders.segment == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (
        squared_distances[traders.segment, range(len(traders))].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=0) == traders.segment).mean() >= 0.97


@pytest.mark.parametrize("kinds", [1, 2])
def test_traders_with_identical_profiles_share_a_segment(spark, kinds):
    fills_df = frame(
        spark,
        LINEAR.feed,
        [
            make_fill(quantity=0.1 + account_id % kinds, account_id=account_id)
            for account_id in range(7)
        ],
    )
    segmented_df = segments.with_segments(
        segments.build_trader_profiles({LINEAR: fills_df})
    )
    assert collect_sorted_rows(segmented_df, "account_id", "segment") == [
        (account_id, account_id % kinds) for account_id in range(7)
    ]


def test_outcome_model_beats_chance_and_is_calibrated(spark, data_dir):
    scored = estimates.trade_outcome_model(spark, str(data_dir / "sf0.1")).toPandas()
    wins = scored.won.sum()
    losses = (~scored.won).sum()
    roc_auc = (
        scored.win_probability.rank()[scored.won].mean() - (wins + 1) / 2
    ) / losses
    assert scored.pnl_id.is_unique and roc_auc >= 0.6
    assert scored.win_probability.mean() == pytest.approx(scored.won.mean(), abs=0.02)


def test_holdout_outcomes_do_not_leak_into_predictions(spark, folder, tmp_path):
    trades = (
        run_exact_query(folder, "SELECT * FROM closed_pnl")
        .replace({np.nan: None})
        .to_dict("records")
    )
    holdout = [
        row
        for row in trades
        if row["closed_ts"] >= estimates.TRAINING_END and row["pnl"] is not None
    ]
    baseline = collect_sorted_rows(
        estimates.trade_outcome_model(spark, folder), "pnl_id", "win_probability"
    )
    for row in holdout:
        row.update(pnl=1 - row["pnl"], avg_exit_price=Decimal(3))
    rescored_df = estimates.trade_outcome_model(
        spark, write_tables(tmp_path, closed_pnl=trades)
    )
    assert [pnl_id for pnl_id, _ in baseline] == sorted(
        {row["pnl_id"] for row in holdout}
    )
    assert all(0 < probability < 1 for _, probability in baseline)
    assert collect_sorted_rows(rescored_df, "pnl_id", "win_probability") == baseline


def test_setup_model_is_accurate_on_holdout_pages(spark, data_dir):
    pages = (
        estimates.journal_setup_model(spark, str(data_dir / "sf0.1"))
        .toPandas()
        .dropna(subset="setup")
    )
    assert len(pages) >= 500 and (pages.setup == pages.suggested).mean() >= 0.75


def test_every_non_training_page_with_notes_gets_a_suggestion(spark, folder):
    pages = run_exact_query(folder, sql.build_query_sql("current_pages")).query(
        "notes.notna() and notes != ''"
    )
    train_mask = pages.setup.notna() & (pages.created_ts < estimates.TRAINING_END)
    rows = collect_sorted_rows(
        estimates.journal_setup_model(spark, folder),
        "account_id",
        "page_id",
        "suggested",
        "confidence",
    )
    assert [row[:2] for row in rows] == sorted(
        zip(pages.account_id[~train_mask], pages.page_id[~train_mask])
    )
    assert all(
        suggested in set(pages.setup[train_mask]) and 0 < confidence <= 1
        for *_, suggested, confidence in rows
    )


def test_suggestions_match_naive_bayes_and_ignore_case(spark):
    model = setups.fit(
        frame(
            spark,
            "notes string, setup string",
            [("up up", "rise"), ("up down", "fall"), ("down", "fall")],
        ),
        1,
    )
    pages_df = frame(
        spark,
        "account_id int, page_id int, notes string",
        [(1, 1, "up"), (1, 2, "  UP, what? "), (1, 3, "what")],
    )
    rise_score = 1 / 3 * 3 / 4
    fall_score = 2 / 3 * 2 / 5
    expected_posterior = pytest.approx(fall_score / (rise_score + fall_score), abs=1e-5)
    assert collect_sorted_rows(
        setups.with_suggestions(pages_df, model), "page_id", "suggested", "confidence"
    ) == [
        (1, "fall", expected_posterior),
        (2, "fall", expected_posterior),
        (3, "fall", pytest.approx(2 / 3, abs=1e-5)),
    ]


def test_unseen_label_token_pairs_are_smoothed(spark):
    model = setups.fit(
        frame(
            spark,
            "notes string, setup string",
            [("up", "rise")] * 9 + [("odd a b c", "fall")],
        ),
        1,
    )
    pages_df = frame(
        spark,
        "account_id int, page_id int, notes string",
        [(1, 1, "odd"), (1, 2, "odd odd")],
    )
    rise_likelihood, fall_likelihood = 1 / 14, 2 / 9
    assert collect_sorted_rows(
        setups.with_suggestions(pages_df, model), "page_id", "suggested", "confidence"
    ) == [
        (
            1,
            "rise",
            pytest.approx(
                9 * rise_likelihood / (9 * rise_likelihood + fall_likelihood), abs=1e-5
            ),
        ),
        (
            2,
            "fall",
            pytest.approx(
                fall_likelihood**2 / (9 * rise_likelihood**2 + fall_likelihood**2),
                abs=1e-5,
            ),
        ),
    ]


def test_every_execution_gets_a_finite_score(spark, folder, ledger):
    rows = collect_sorted_rows(
        estimates.unusual_fill_scores(spark, folder),
        "contract_type",
        "account_id",
        "fill_id",
        "score",
    )
    assert [row[:3] for row in rows] == sorted(
        zip(ledger.contract_type, ledger.account_id, ledger.fill_id)
    )
    assert all(0 <= score < math.inf for *_, score in rows)


@pytest.mark.usefixtures("either_size")
def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(8)
    normal_fills = [
        make_fill(
            1440 * day + rng.uniform(0, 300),
            quantity=round(rng.lognormvariate(0, 0.3), 4),
            price=round(rng.gauss(100 + day, 1), 4),
            account_id=account_id,
        )
        for account_id in range(5)
        for day in range(40)
        for _ in range(3)
    ]
    price_outlier = make_fill(60, quantity=0.1, price=1000)
    size_outlier = make_fill(60, quantity=100)
    off_hours_burst = [
        make_fill(17 * 60 + n / 10, quantity=12, symbol="XUSDT") for n in range(12)
    ]
    scored_df = anomalies.score_fill_anomalies(
        {
            LINEAR: frame(
                spark,
                LINEAR.feed,
                [*normal_fills, price_outlier, size_outlier, *off_hours_burst],
            )
        }
    )
    flagged = dict(
        collect_sorted_rows(scored_df.where("needs_review"), "fill_id", "reason")
    )
    assert set(flagged) == {
        fill["fill_id"] for fill in (price_outlier, size_outlier, *off_hours_burst)
    }
    assert (flagged[price_outlier["fill_id"]], flagged[size_outlier["fill_id"]]) == (
        "off_market_price",
        "unusual_size",
    )


@pytest.mark.parametrize("name", sorted(set(named_queries()) - set(sql.names())))
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert named_queries()[name](spark, write_tables(tmp_path)).isEmpty()
