"""Tests for audits of missed, duplicate and revised poll data, using synthetic input and hand-computed results."""

from datetime import date
from decimal import Decimal

from fillbook.feeds.health import compute_feed_reliability
from fillbook.feeds.paging import find_pagination_gaps
from fillbook.feeds.responses import validate_responses, select_replies
from fillbook.journal import coverage
from fillbook.journal.pages import current_pages
from fillbook.journal.review import audit_entries
from fillbook.markets import INVERSE
from fillbook.trading.history import get_fill_revisions
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    at_minute,
    make_fill,
    frame,
    make_inverse_poll,
    make_journal_response,
    make_response,
    make_spot_fill,
    make_journal_property,
)


def make_checked_responses(spark, *polls):
    return validate_responses(
        frame(spark, "poll_responses", [row for poll in polls for row in poll])
    )


def test_trade_is_missed_when_superseded_or_position_closes_before_poll(spark):
    old, superseded, latest, closed = (
        make_fill(minutes, price=price) for price, minutes in enumerate((-9, 1, 2, 6))
    )
    responses_df = make_checked_responses(
        spark,
        make_inverse_poll(0, [old], held=[]),
        make_inverse_poll(5, [latest, superseded, old]),
        make_inverse_poll(10, [closed, latest, superseded, old], held=[]),
    )
    assert collect_sorted_rows(
        coverage.find_missed_trades(responses_df), "poll_ts", "price", "reason"
    ) == [
        (at_minute(5), 1, "superseded"),
        (at_minute(10), 3, "position_closed"),
    ]


def test_poll_is_stale_when_it_regresses_to_older_trade(spark):
    older, newer = make_fill(1), make_fill(3)
    responses_df = make_checked_responses(
        spark,
        make_inverse_poll(5, [newer, older]),
        make_inverse_poll(10, [older]),
        make_inverse_poll(15, [newer]),
    )
    assert collect_sorted_rows(
        coverage.find_stale_candidates(responses_df), "poll_ts", "behind_seconds"
    ) == [(at_minute(10), 120)]


def test_detection_latency_uses_landing_time_of_first_poll_with_trade(spark):
    on_time, delayed = make_fill(4), make_fill(11)
    responses_df = make_checked_responses(
        spark,
        make_inverse_poll(0, [make_fill(-60)]),
        make_inverse_poll(5, [on_time]),
        make_inverse_poll(10, [on_time]),
        make_inverse_poll(15, [delayed], landed_ts=at_minute(30)),
    )
    assert collect_sorted_rows(coverage.compute_detection_latencies(responses_df)) == [
        ("inverse", date(2023, 1, 1), 2, 1, 600, 1140)
    ]


def test_fill_revisions_ignore_numeric_formatting_changes(spark):
    fill = make_fill(exec_fee="0.1")
    fees = {0: "0.1", 5: "1e-1", 10: "0.2", 15: "0.20"}
    responses_df = make_checked_responses(
        spark,
        *(
            make_inverse_poll(minutes, [{**fill, "exec_fee": fee}])
            for minutes, fee in fees.items()
        )
    )
    actual = collect_sorted_rows(
        get_fill_revisions(select_replies(responses_df)),
        "revision",
        "first_seen",
        "last_seen",
        "changed_fields",
        "previous.fee",
    )
    assert actual == [(1, at_minute(10), at_minute(15), ["fee"], Decimal("0.1"))]


def test_feed_reliability_counts_recovered_and_lost_requests(spark):
    failed = make_response("accounts", [], status=503)
    lost = make_response("accounts", [], page=2, body="")
    responses_df = make_checked_responses(
        spark, [failed, failed, make_response("accounts", []), lost]
    )
    assert collect_sorted_rows(compute_feed_reliability(responses_df)) == [
        ("accounts", at_minute(0), 2, 3, 2, 2, 1, 1)
    ]


def test_failure_after_success_is_not_counted_as_recovery(spark):
    responses_df = make_checked_responses(
        spark,
        [make_response("accounts", []), make_response("accounts", [], status=503)],
    )
    assert collect_sorted_rows(
        compute_feed_reliability(responses_df),
        "failed_responses",
        "first_failures",
        "recovered_requests",
    ) == [(1, 0, 0)]


def test_spot_order_spanning_midnight_counts_as_one_trade_per_day(spark):
    midnight = 14 * 60
    fills = [
        make_spot_fill(midnight + 1, order_id="o"),
        make_spot_fill(midnight - 1, order_id="o"),
    ]
    empty_response = make_response("spot_fills", [], midnight - 3)
    full_response = make_response("spot_fills", fills, midnight + 2)
    missed_df = coverage.find_missed_trades(
        make_checked_responses(spark, [empty_response, full_response])
    )
    assert collect_sorted_rows(missed_df, "trade_ts", "reason") == [
        (at_minute(midnight - 1), "superseded")
    ]

    partial_response = make_response("spot_fills", fills[1:], midnight)
    latencies_df = coverage.compute_detection_latencies(
        make_checked_responses(spark, [empty_response, partial_response, full_response])
    )
    assert collect_sorted_rows(latencies_df, "trade_date", "max_seconds") == [
        (date(2023, 1, 1), 60),
        (date(2023, 1, 2), 60),
    ]


def test_pagination_gaps_distinguish_lost_failed_overlapping_and_truncated_pages(spark):
    def make_page(minutes, page_number, fills, **envelope):
        return make_response(
            "inverse_fills", fills, minutes, page=page_number, **envelope
        )

    fill_a, fill_b = make_fill(), make_fill()
    responses_df = make_checked_responses(
        spark,
        [
            make_page(0, 1, [fill_a, fill_a]),
            make_page(0, 2, [fill_a]),
            make_page(0, 2, []),
        ]
        * 2,
        [
            make_page(5, 1, [fill_a]),
            make_page(5, 2, [fill_b, fill_a]),
            make_page(5, 5, []),
        ],
        [make_page(10, 1, [fill_a]), make_page(10, 2, [], status=503)],
        [make_page(15, 1, [fill_a])],
        [make_response("spot_fills", [], 20, body='{"fills": [], "has_next": true}')],
        [make_response("spot_fills", [make_spot_fill()], 25)],
    )
    columns = [
        "poll_ts",
        "last_page",
        "lost_pages",
        "failed_pages",
        "repeated_fills",
        "cut_short",
        "complete",
    ]
    assert collect_sorted_rows(find_pagination_gaps(responses_df), *columns) == [
        (at_minute(5), 5, 2, 0, 1, False, True),
        (at_minute(10), 2, 0, 1, 0, False, False),
        (at_minute(15), 1, 0, 0, 0, True, True),
        (at_minute(20), 1, 0, 0, 0, True, True),
    ]


def test_journal_page_is_confirmed_by_any_trade_with_same_second_and_price(spark):
    def make_page(start, price):
        return {
            "Asset": make_journal_property("select", {"name": "BTCUSD"}),
            "Side": make_journal_property("select", {"name": "Long"}),
            "Entry Date": make_journal_property("date", {"start": start}),
            "Entry Price": make_journal_property("number", price),
        }

    pages = {
        "a": make_page("2023-01-01T10:00:00.5Z", 3),
        "b": make_page("2023-01-01T10:00:00", 2),
        "c": make_page("2023-01-01", 1),
    }
    pages_df = current_pages(
        validate_responses(
            frame(spark, "journal_responses", [make_journal_response(pages)])
        )
    )
    fills = {
        INVERSE: frame(spark, INVERSE.feed, [make_fill(price=1), make_fill(price=3)])
    }
    assert collect_sorted_rows(
        audit_entries(pages_df, fills), "page_id", "trades", "status"
    ) == [
        ("a", 2, "confirmed"),
        ("b", 2, "price_differs"),
        ("c", 0, "no_trade"),
    ]
