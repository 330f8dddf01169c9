"""Named reports on a few made-up rows, with results worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from fillbook.plans import feeds, pages, reports, steps, trades
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    at_minute,
    make_fill,
    make_journal_response,
    make_response,
    make_spot_fill,
    make_journal_property,
    write_tables,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def run(spark, tmp_path):
    def run_on(query, *columns, **tables):
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path / query.__name__, **tables)), *columns
        )

    return run_on


def result(pnl_id, pnl, minutes=0, account_id=1, contract_type="usdt_perp", **other):
    row = {
        "pnl_id": pnl_id,
        "account_id": account_id,
        "contract_type": contract_type,
        "symbol": "BTCUSD",
    }
    return {
        **row,
        "closed_ts": at_minute(minutes),
        "pnl": None if pnl is None else Decimal(pnl),
        **other,
    }


def position(
    minutes,
    side,
    size,
    value=1,
    entry_price=100,
    pos=0,
    symbol="BTCUSD",
    contract_type="usdt_perp",
):
    return (
        1,
        at_minute(minutes),
        contract_type,
        pos,
        symbol,
        side,
        str(size),
        str(value),
        str(entry_price),
    )


def test_the_scorecard_values_coins_at_the_exit_and_lets_ties_share_a_rank(run):
    in_coins = result(2, "0.5", contract_type="inverse", avg_exit_price=Decimal(40))
    first = [
        result(1, 10),
        result(1, 10),
        in_coins,
        result(3, -6),
        result(4, 0),
        result(5, None),
    ]
    others = [
        result(6, 24, account_id=2),
        result(7, 1, account_id=3),
        result(8, -2, 31 * MINUTES_PER_DAY, account_id=3),
    ]
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    assert_same_rows(
        run(reports.trader_scorecard, closed_pnl=first + others),
        [
            (1, january, 4, 2, 1, 0.5, 24.0, 5.0, 5.0, -6.0, 1),
            (2, january, 1, 1, 0, 1.0, 24.0, None, 24.0, 24.0, 1),
            (3, january, 1, 1, 0, 1.0, 1.0, None, 1.0, 1.0, 3),
            (3, february, 1, 0, 1, 0.0, -2.0, 0.0, -2.0, -2.0, 1),
        ],
    )


def test_zero_and_unknown_results_break_no_streak(run):
    results = [result(n, pnl, n) for n, pnl in enumerate([3, 0, 4, -1, None, -2, 5])]
    assert run(reports.win_loss_streaks, closed_pnl=results * 2) == [
        (1, 1, "win", 2, at_minute(0), at_minute(2), 7, False),
        (1, 2, "loss", 2, at_minute(3), at_minute(5), -3, False),
        (1, 3, "win", 1, at_minute(6), at_minute(6), 5, True),
    ]


def test_costs_are_split_into_fees_rebates_and_funding_and_totalled_three_ways(run):
    inverse = [
        make_fill(0, "Buy", 50, 200, exec_fee="0.01"),
        make_fill(1, price=200, exec_fee="-0.02", exec_type="Funding"),
    ]
    spot = [make_spot_fill(31 * MINUTES_PER_DAY, "SELL", 2, 30, commission="-0.5")]
    january = (1, 50, 2, 0, -4)
    february = (1, 60, 0, -0.5, 0)
    assert run(
        reports.monthly_costs,
        "* EXCEPT (account_id)",
        inverse_fills=inverse * 2,
        spot_fills=spot,
    ) == [
        ("2023-01", "all", *january),
        ("2023-01", "inverse", *january),
        ("2023-02", "all", *february),
        ("2023-02", "spot", *february),
        ("all", "all", 2, 110, 2, -0.5, -4),
        ("all", "inverse", *january),
        ("all", "spot", *february),
    ]


def test_exposure_is_marked_at_anyones_last_price(run):
    found = run(
        reports.cross_venue_exposure,
        inverse_fills=[make_fill(0, "Sell", 500)],
        linear_fills=[
            make_fill(0, "Buy", 1, 90, symbol="BTCUSDT"),
            make_fill(1, "Sell", 1, 95, symbol="BTCUSDT"),
        ],
        spot_fills=[
            make_spot_fill(0, "BUY", 3, 100),
            make_spot_fill(9, "SELL", 1, 120, account_id=2),
        ],
    )
    assert found == [
        (1, "BTC", -500, 0, 360, -140, 860, True),
        (2, "BTC", 0, 0, -120, -120, 120, False),
    ]


def test_open_positions_are_valued_at_the_price_as_of_their_snapshot(run):
    market = [
        make_fill(5, price=110, account_id=2),
        make_fill(6, price=999, account_id=2),
    ]
    snapshots = [
        position(4, "Buy", 2),
        position(5, "Buy", 2),
        position(5, "Sell", 3, pos=1),
        position(5, "Buy", 9, value=0, pos=2),
        position(5, "Buy", 500, contract_type="inverse"),
    ]
    tables = {
        "position_snapshots": snapshots,
        "linear_fills": market,
        "inverse_fills": market,
    }
    assert run(
        reports.unrealized_pnl, "poll_ts", "mark_price", "unrealized_usd", **tables
    ) == [
        (at_minute(5), 110, -30),
        (at_minute(5), 110, 20),
        (at_minute(5), 110, 50),
        (at_minute(4), None, None),
    ]


def test_an_episode_ends_when_the_side_turns_or_the_symbol_goes_unlisted(run):
    snapshots = [
        position(0, "Buy", 1, 5),
        position(1, "Buy", 1, 8),
        position(2, "Sell", 1, 2),
    ]
    snapshots += [position(3, "None", 0, 0, symbol="ETHUSD"), position(4, "Sell", 1, 3)]
    columns = "* EXCEPT (account_id, contract_type, symbol)"
    assert run(trades.position_episodes, columns, position_snapshots=snapshots * 2) == [
        (at_minute(0), "Buy", at_minute(1), at_minute(2), 2, 8),
        (at_minute(2), "Sell", at_minute(2), at_minute(3), 1, 2),
        (at_minute(4), "Sell", at_minute(4), None, 1, 3),
    ]


def test_reported_positions_are_netted_and_held_against_the_fills_so_far(run):
    snapshots = [
        position(1, "Buy", 5),
        position(1, "Sell", 2, pos=1),
        position(2, "None", 0, 0),
    ]
    tables = {
        "position_snapshots": snapshots,
        "linear_fills": [make_fill(1, "Buy", 3), make_fill(2, "Sell", "2.5")],
    }
    found = run(
        reports.position_reconciliation,
        "poll_ts",
        "reported",
        "computed",
        "difference",
        "agrees",
        **tables
    )
    assert found == [(at_minute(1), 3, 3, 0, True), (at_minute(2), 0, 0.5, -0.5, False)]


def test_closed_results_are_matched_with_closing_fills_by_order(run):
    fills = [
        make_fill(closed_size=size, order_id=order)
        for order, size in zip("aabcd", (1, 2, 1, 4, 0))
    ]
    results = [
        result(n, 1, order_id=order, closed_size=Decimal(3))
        for n, order in enumerate("abd")
    ]
    columns = "* EXCEPT (account_id, contract_type, symbol)"
    assert set(
        run(
            reports.closed_pnl_reconciliation,
            columns,
            linear_fills=fills,
            closed_pnl=results,
        )
    ) == {
        ("a", 1, 2, 3, 3, "matched"),
        ("b", 1, 1, 3, 1, "size_differs"),
        ("c", 0, 1, None, 4, "no_record"),
        ("d", 1, 0, 3, None, "no_fills"),
    }


def test_page_changes_skip_failed_reads_and_ignore_the_order_of_properties(run):
    one = make_journal_property("number", 1)
    two = make_journal_property("number", 2)
    reads = [
        make_journal_response(
            {"same": {"A": one, "B": two}, "edit": {"A": one, "B": one}, "gone": {}}, 0
        ),
        make_journal_response({}, 5, status=502),
        make_journal_response(
            {
                "same": {"B": two, "A": one},
                "edit": {"A": two, "B": one, "C": one},
                "new": {},
            },
            10,
        ),
    ]
    assert run(pages.journal_page_changes, journal_responses=reads) == [
        (1, at_minute(10), "edit", at_minute(0), "edited", ["A", "C"]),
        (1, at_minute(10), "gone", at_minute(0), "removed", []),
        (1, at_minute(10), "new", at_minute(0), "added", []),
    ]


def test_an_outage_is_over_ten_minutes_without_a_complete_poll_of_the_venue(run):
    statuses = {0: 200, 10: 200, 15: 503, 20.5: 200, 90: 503}
    polls = [
        make_response("accounts", [], minutes, status=status)
        for minutes, status in statuses.items()
    ]
    found = run(
        feeds.poll_outages, poll_responses=[*polls, make_response("positions", [], 14)]
    )
    assert found == [(1, "spot", at_minute(10), at_minute(20.5), 630, 1)]


def test_an_account_is_marked_on_every_trading_day_and_pays_funding_in_between(run):
    found = run(
        reports.daily_mark_to_market,
        inverse_fills=[
            make_fill(0, "Buy", 200, 100, exec_fee="0.01"),
            make_fill(MINUTES_PER_DAY, price=100, exec_fee="0.02", exec_type="Funding"),
            make_fill(2 * MINUTES_PER_DAY, "Sell", 125, 125, account_id=2),
        ],
        spot_fills=[make_spot_fill(3 * MINUTES_PER_DAY, "BUY", 1, 10, commission=1)],
    )
    assert found == [
        (1, date(2023, 1, 1), -200, 200, 1, -1, -1),
        (1, date(2023, 1, 3), -200, 250, 3, 47, 48),
        (1, date(2023, 1, 4), -210, 260, 4, 46, -1),
        (2, date(2023, 1, 3), 125, -125, 0, 0, 0),
        (2, date(2023, 1, 4), 125, -125, 0, 0, 0),
    ]


def test_the_spelling_steps_cover_spot_sales_and_linear_closes(run):
    tables = {
        "linear_fills": [
            make_fill(0, "Buy", price="1.000015", closed_size=1, symbol="BTCUSDT")
        ],
        "spot_fills": [make_spot_fill(1, "SELL", price="2.000025")],
    }
    assert run(steps.side_label, "side", "label", **tables) == [
        ("Buy", "Long"),
        ("SELL", "Short"),
    ]
    assert run(steps.state_key, "state_key", **tables) == [
        ("BYBIT_BTCUSDT",),
        ("CB_BTC-USD",),
    ]
    assert run(steps.round_entry_price, "entry_price", **tables) == [
        (1.00002,),
        (2.00002,),
    ]
    assert run(steps.entry_date_text, "entry_date", **tables) == [
        ("2023-01-01T10:00:00",),
        ("2023-01-01T10:01:00",),
    ]
