"""Tests for deriving trades, candidates and entries from fills, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from fillbook.feeds.responses import validate_responses
from fillbook.journal.entries import entries
from fillbook.markets import INVERSE, LINEAR, SPOT
from fillbook.plans.steps import cast_spot_amounts
from fillbook.trading import positions, results, trades
from fillbook.trading.candidates import build_candidates
from fillbook.trading.changes import judged
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    at_minute,
    make_fill,
    frame,
    make_inverse_poll,
    make_response,
    make_spot_fill,
    write_tables,
)

DERIVATIVE_FILLS = [
    make_fill(0, "Buy", 100, 20000, cross_seq=100, exec_value="0.005"),
    make_fill(0.25, "Buy", 500, 25000, cross_seq=100, exec_value="0.02"),
    make_fill(360, "Sell", 600, 24000, cross_seq=101, exec_type="Funding"),
    make_fill(420, "Sell", 600, 25000, cross_seq=102, closed_size=600),
    make_fill(420.25, "Sell", 100, 25000, cross_seq=102),
    make_fill(0, "Buy", 10, 1000, symbol="ETHUSD", cross_seq=200),
    make_fill(1, "Buy", 10, 1250, symbol="ETHUSD", cross_seq=201),
    make_fill(2, "Buy", 10, 1000, symbol="ETHUSD", cross_seq=200),
    make_fill(0, "Sell", 0, 0.5, symbol="XRPUSD", exec_value=0),
]
SPOT_FILLS = [
    make_spot_fill(
        0,
        "BUY",
        3,
        200,
        order_id="o1",
        commission="0.3",
        sequence_timestamp="2023-01-01T10:00:00.55Z",
    ),
    make_spot_fill(
        0,
        "BUY",
        1,
        100,
        order_id="o1",
        commission="0.1",
        sequence_timestamp="2023-01-01T10:00:00.5Z",
    ),
    make_spot_fill(839, "BUY", 1, 10, order_id="o2", product_id="ETH-USD"),
    make_spot_fill(841, "BUY", 2, 12, order_id="o2", product_id="ETH-USD"),
    make_spot_fill(3000, "SELL", 1, 300, order_id="o3"),
]
A = make_fill(-3, price=1)
B = make_fill(-2, price=2)
C = make_fill(-1, price=3)
EXTRA_FILL_OF_TRADE_A = make_fill(-3, price=1, cross_seq=A["cross_seq"])


def collect_latest_entries(spark, market, fills):
    latest_trades_df = trades.get_latest_stored_opening_trades(
        {market: frame(spark, market.feed, fills * 2)}
    )
    return collect_sorted_rows(
        entries(latest_trades_df), "asset", "entry_price", "entry_date", "side"
    )


def test_inverse_trades_are_value_weighted_and_ranked_by_last_fill(spark):
    assert set(collect_latest_entries(spark, INVERSE, DERIVATIVE_FILLS)) == {
        ("BTCUSD", 24000.0, "2023-01-01T10:00:00", "Long"),
        ("ETHUSD", 1000.0, "2023-01-01T10:00:00", "Long"),
        ("XRPUSD", None, "2023-01-01T10:00:00", "Short"),
    }


def test_linear_fills_are_not_aggregated(spark):
    assert collect_latest_entries(spark, LINEAR, DERIVATIVE_FILLS) == [
        ("BTCUSD", 25000.0, "2023-01-01T17:00:15", "Short"),
        ("ETHUSD", 1000.0, "2023-01-01T10:02:00", "Long"),
        ("XRPUSD", 0.5, "2023-01-01T10:00:00", "Short"),
    ]


def test_inverse_aggregation_supports_other_execution_types(spark):
    fills_df = frame(spark, INVERSE.feed, DERIVATIVE_FILLS)
    assert collect_sorted_rows(
        trades.aggregate_inverse_trades(fills_df, exec_type="Funding"), "trade_ref"
    ) == [("101",)]


def test_spot_orders_use_unweighted_mean_price_and_split_by_date(spark):
    fills_df = frame(spark, SPOT.feed, SPOT_FILLS)
    assert collect_sorted_rows(
        trades.aggregate_spot_orders(fills_df),
        "trade_ref",
        "order_date",
        "price",
        "quantity",
        "fee",
    ) == [
        ("o1", date(2023, 1, 1), 150.0, 4, Decimal("0.4")),
        ("o2", date(2023, 1, 1), 10.0, 1, 0),
        ("o2", date(2023, 1, 2), 12.0, 2, 0),
        ("o3", date(2023, 1, 3), 300.0, 1, 0),
    ]
    assert collect_sorted_rows(
        trades.aggregate_spot_orders(fills_df, side="SELL"), "trade_ref"
    ) == [("o3",)]
    assert collect_latest_entries(spark, SPOT, SPOT_FILLS) == [
        ("BTC-USD", 150.0, "2023-01-01T10:00:00", "Long"),
        ("ETH-USD", 12.0, "2023-01-02T00:01:00", "Long"),
    ]


def test_strict_cast_error_identifies_invalid_fill(spark, tmp_path):
    assert (
        cast_spot_amounts(
            spark, write_tables(tmp_path / "clean", spot_fills=SPOT_FILLS), strict=True
        ).count()
        == 5
    )
    invalid_tables_dir = write_tables(
        tmp_path / "spoiled",
        spot_fills=[*SPOT_FILLS, make_spot_fill(size="lots", fill_id="odd")],
    )
    with pytest.raises(PySparkException, match="fill odd of account 1"):
        cast_spot_amounts(spark, invalid_tables_dir, strict=True).count()


def test_mean_price_tie_uses_decimal_rounding(spark):
    fills = [
        make_spot_fill(price=price, order_id="o")
        for price in ("1.000005", "1.00000501")
    ]
    assert collect_latest_entries(spark, SPOT, fills)[0][1] == 1.00001


def test_open_positions_use_last_open_row_per_symbol(spark):
    symbol_values = [
        ("A", "10"),
        ("A", "20"),
        ("B", "10"),
        ("B", "0"),
        ("C", "0.00000000"),
        ("D", "-1"),
        ("E", None),
        (None, "5"),
    ]
    rows = [
        (1, at_minute(0), "inverse", pos, symbol, "Buy", "1", value)
        for pos, (symbol, value) in enumerate(symbol_values)
    ]
    positions_df = positions.parse_positions(frame(spark, "position_snapshots", rows))
    assert collect_sorted_rows(
        positions.get_open_positions(positions_df), "symbol", "position_value"
    ) == [("A", 20), ("B", 10)]
    assert collect_sorted_rows(
        positions.get_open_positions(positions_df, "B"), "symbol"
    ) == [("B",)]


def test_closed_pnl_lookup_requires_symbol(spark):
    closed_pnl_df = frame(
        spark,
        "closed_pnl",
        [{"pnl_id": 1, "symbol": "AB"}] * 2 + [{"pnl_id": 2, "symbol": "A"}],
    )
    assert collect_sorted_rows(
        results.get_pnl_for_symbols(closed_pnl_df, "AB"), "pnl_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        results.get_pnl_for_symbols(closed_pnl_df, ["A", "A", "AB", "none"]), "pnl_id"
    ) == [(1,), (2,)]
    for empty_symbols in ([], "", None):
        with pytest.raises(ValueError):
            results.get_pnl_for_symbols(closed_pnl_df, empty_symbols)


def collect_emitted_by_account(spark, responses, state=()):
    candidates_df = build_candidates(
        validate_responses(frame(spark, "poll_responses", responses)), [INVERSE]
    )
    changed_df = judged(candidates_df, frame(spark, "last_logged", state)).filter(
        "changed"
    )
    prices_by_account = {}
    for account_id, _, price in collect_sorted_rows(
        changed_df, "account_id", "poll_ts", "record.price"
    ):
        prices_by_account.setdefault(account_id, []).append(price)
    return prices_by_account


def test_trade_is_logged_when_it_differs_from_previous_trade(spark):
    no_position = None
    cases = [
        ([[A], [A], [A]], [1]),
        ([[A], [B, A], [A]], [1, 2, 1]),
        ([[A], [EXTRA_FILL_OF_TRADE_A, A]], [1, 1]),
        ([[A], no_position, [A]], [1]),
        ([[A], [C, B, A]], [1, 3]),
    ]
    responses = [
        row
        for account_id, (polls, _) in enumerate(cases)
        for poll_index, fills in enumerate(polls)
        for row in make_inverse_poll(
            5 * poll_index,
            fills or [B],
            held=["BTCUSD"] if fills else [],
            account_id=account_id,
        )
    ]
    assert collect_emitted_by_account(spark, responses) == {
        account_id: prices for account_id, (_, prices) in enumerate(cases)
    }


def test_change_detection_uses_stored_record_as_baseline(spark):
    amounts = {"quantity": Decimal(1), "exec_value": Decimal(1), "fee": Decimal(0)}
    matching_record = {
        "trade_ref": A["cross_seq"],
        "side": "Buy",
        "price": 1.0,
        "trade_ts": at_minute(-3),
        **amounts,
    }
    state_by_account = {
        1: (-5, matching_record),
        2: (-5, {**matching_record, "price": 1.000000005}),
        3: (-5, {**matching_record, "price": 1.00000002}),
        4: (-5, {**matching_record, "fee": None}),
        5: (-5, None),
        6: (0, None),
    }
    state = [
        (account_id, "BYBIT_BTCUSD", at_minute(poll_minute), record)
        for account_id, (poll_minute, record) in state_by_account.items()
    ]
    responses = [
        row
        for account_id in state_by_account
        for row in make_inverse_poll(0, [A], account_id=account_id)
    ]
    assert set(collect_emitted_by_account(spark, responses, state)) == {3, 4, 5}


def test_only_complete_polls_produce_candidates(spark):
    incomplete_poll = [
        *make_inverse_poll(0, [A]),
        make_response("inverse_fills", [B], page=2, status=503),
    ]
    retried_poll = [
        *make_inverse_poll(0, [A], account_id=2),
        make_response("inverse_fills", [B], account_id=2, status=503),
    ]
    assert collect_emitted_by_account(spark, incomplete_poll + retried_poll) == {2: [1]}


def test_timestamp_ties_break_by_page_then_response_id_then_row_position(spark):
    first, second, third, fourth = (make_fill(0, price=price) for price in (1, 2, 3, 4))
    min_page, max_response_id = -(2**31), 2**63 - 1
    fill_responses = [
        make_response(
            "inverse_fills", [fourth], page=2**31 - 1, response_id=-max_response_id
        ),
        make_response(
            "inverse_fills",
            [third],
            page=min_page,
            response_id=max_response_id,
            symbol="asked again",
        ),
        make_response(
            "inverse_fills",
            [first, second],
            page=min_page,
            response_id=max_response_id - 1,
        ),
    ]
    assert collect_emitted_by_account(
        spark, make_inverse_poll(0, []) + fill_responses
    ) == {1: [1]}
