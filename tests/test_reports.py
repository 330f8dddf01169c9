"""Test the reports against manually calculated results."""

from decimal import Decimal

import pytest

from fillbook.analytics import activity, cost_basis, performance, prices, trips
from fillbook.analytics.copy_trading import find_copy_trading_groups
from fillbook.markets import LINEAR, SPOT
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import at_minute, make_fill, frame, make_spot_fill

MICROSECOND_IN_MINUTES = 1 / 60e6


def make_linear_fill_tables(spark, *fills):
    return {LINEAR: frame(spark, LINEAR.feed, fills)}


def make_closed_pnl_df(spark, *pnl_records):
    rows = [
        {
            "pnl_id": n,
            "account_id": 1,
            "contract_type": "usdt_perp",
            "symbol": "BTCUSD",
            "closed_ts": at_minute(minutes),
            "pnl": Decimal(pnl),
        }
        for n, (minutes, pnl) in enumerate(pnl_records)
    ]
    return frame(spark, "closed_pnl", rows)


def test_position_reversal_closes_round_trip_and_opens_next(spark):
    fills = make_linear_fill_tables(
        spark,
        make_fill(0, "Buy", 1, 10),
        make_fill(1, "Buy", 3, 20),
        make_fill(2, "Sell", 6, 30),
        make_fill(3, "Buy", 1, 25),
    )
    columns = [
        "trip_no",
        "side",
        "opened_ts",
        "closed_ts",
        "fills",
        "peak_quantity",
        "entry_price",
        "exit_price",
    ]
    assert_same_rows(
        collect_sorted_rows(trips.build_round_trips(fills), *columns),
        [
            (1, "Long", at_minute(0), at_minute(2), 3, 4, 17.5, 30.0),
            (2, "Short", at_minute(2), None, 2, 2, 30.0, 25.0),
        ],
    )


@pytest.fixture
def spot_holding(spark):
    fill_specs = [
        ("s0", "SELL", 1, 5),
        ("b1", "BUY", 2, 10),
        ("b2", "BUY", 2, 20),
        ("s1", "SELL", 3, 30),
        ("s2", "SELL", 2, 40),
        ("b3", "BUY", 1, 50),
    ]
    fills = [
        make_spot_fill(n, side, size, price, fill_id=fill_id, commission=2)
        for n, (fill_id, side, size, price) in enumerate(fill_specs)
    ]
    return {SPOT: frame(spark, SPOT.feed, fills)}


def test_fifo_matches_sales_to_oldest_prior_lots(spot_holding):
    assert_same_rows(
        collect_sorted_rows(
            cost_basis.match_fifo_lots(spot_holding),
            "sell_fill_id",
            "match_no",
            "buy_fill_id",
            "quantity",
            "gain",
        ),
        [
            ("s0", 1, None, 1, None),
            ("s1", 1, "b1", 2, 40),
            ("s1", 2, "b2", 1, 10),
            ("s2", 1, "b2", 1, 20),
            ("s2", 2, None, 1, None),
        ],
    )


def test_average_cost_resets_after_holding_is_fully_sold(spot_holding):
    assert_same_rows(
        collect_sorted_rows(
            cost_basis.compute_average_costs(spot_holding),
            "fill_id",
            "held",
            "average_cost",
            "cost_of_sale",
            "uncovered",
        ),
        [
            ("s0", 0.0, None, 0.0, 1.0),
            ("b1", 2.0, 11.0, None, 0.0),
            ("b2", 4.0, 16.0, None, 0.0),
            ("s1", 1.0, 16.0, 48.0, 0.0),
            ("s2", 0.0, None, 16.0, 1.0),
            ("b3", 1.0, 52.0, None, 0.0),
        ],
    )


def test_gap_of_exactly_30_minutes_continues_session(spark):
    fills = make_linear_fill_tables(
        spark,
        make_fill(0),
        make_fill(30, symbol="ETHUSD"),
        make_fill(60 + MICROSECOND_IN_MINUTES),
    )
    assert collect_sorted_rows(
        activity.sessionize_executions(fills), "session_no", "executions", "instruments"
    ) == [(1, 2, 2), (2, 1, 1)]


def test_slippage_uses_other_accounts_in_inclusive_one_hour_lookback(spark):
    peer_prices = [
        (-60 - MICROSECOND_IN_MINUTES, 999),
        (-60, 90),
        (0, 120),
        (MICROSECOND_IN_MINUTES, 999),
    ]
    peer_fills = [
        make_fill(minutes, price=price, account_id=2, closed_size=1)
        for minutes, price in peer_prices
    ]
    own_fills = [make_fill(-1, price=999, closed_size=1), make_fill(0, price=210)]
    slippage_df = prices.compute_slippage(
        make_linear_fill_tables(spark, *peer_fills, *own_fills)
    )
    assert collect_sorted_rows(slippage_df, "peers", "peer_price", "cost_ratio") == [
        (2, 105.0, 2.0)
    ]


def test_reentries_are_counted_within_one_hour_after_loss(spark):
    fills = make_linear_fill_tables(
        spark,
        make_fill(0),
        make_fill(1, symbol="ETHUSD"),
        make_fill(2, closed_size=1),
        make_fill(60),
        make_fill(60 + MICROSECOND_IN_MINUTES),
    )
    reentries_df = activity.find_reentries_after_loss(
        make_closed_pnl_df(spark, (0, -5), (0, 5)), fills
    )
    assert collect_sorted_rows(
        reentries_df, "reentries", "same_symbol", "reentry_usd", "first_reentry_ts"
    ) == [(2, 1, 200, at_minute(1))]


def test_daily_pnl_curve_fills_date_gaps(spark):
    curve_df = performance.compute_daily_pnl_curves(
        make_closed_pnl_df(spark, (0, -2), (1440, 7), (3 * 1440, -1)), trailing_days=2
    )
    metrics = [
        row[1:]
        for row in collect_sorted_rows(
            curve_df,
            "pnl_date",
            "records",
            "cumulative_usd",
            "trailing_usd",
            "drawdown_usd",
        )
    ]
    assert metrics == [(1, -2, -2, 2), (1, 5, 5, 0), (0, 5, 7, 0), (1, 4, -1, 1)]


def test_copy_trading_accounts_are_grouped_transitively(spark):
    minutes = {
        5: [0, 1, 2],
        6: [0, 1, 2],
        4: [0.5, 1.5, 2.5, 10, 11, 12],
        7: [10, 11, 12, *range(100, 112)],
        8: [10, 11, 12, *range(200, 213)],
        9: [0, 1],
    }
    fills = make_linear_fill_tables(
        spark,
        *(
            make_fill(minute, account_id=account)
            for account in minutes
            for minute in minutes[account]
        )
    )
    assert collect_sorted_rows(find_copy_trading_groups(fills)) == [
        (4, 4, 4, 3),
        (5, 4, 4, 2),
        (6, 4, 4, 2),
        (7, 4, 4, 1),
    ]


def test_mean_prices_handle_sums_exceeding_decimal_range(spark):
    max_amount = 9999999999
    sells = [
        make_fill(
            1, "Sell", max_amount, max_amount, closed_size=max_amount, order_id="o"
        )
        for _ in range(120)
    ]
    fills = make_linear_fill_tables(
        spark,
        *(make_fill(0, "Buy", max_amount, max_amount) for _ in range(120)),
        *sells
    )
    assert_same_rows(
        collect_sorted_rows(prices.build_ohlcv_bars(fills), "mean_price", "volume_usd"),
        [(1.0 * max_amount, 240.0 * max_amount**2)],
    )
    assert_same_rows(
        collect_sorted_rows(
            trips.build_round_trips(fills), "entry_price", "exit_price"
        ),
        [(1.0 * max_amount, 1.0 * max_amount)],
    )
    assert_same_rows(
        collect_sorted_rows(trips.exits(fills), "exit_price"), [(1.0 * max_amount,)]
    )
