"""Tests for the shuffle and write volume of jobs that process landed polls. All input is synthetic."""

import gzip
import json
import random

import pytest

from fillbook.jobs.journaling import Journaler
from fillbook.markets import INVERSE, SPOT
from fillbook.plans import feeds, journaling, streams
from fillbook.sources.landing import write_to_landing, read_landed_responses
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    append_to_table,
    at_minute,
    make_fill,
    frame,
    make_inverse_poll,
    make_response,
    make_spot_fill,
    write_tables,
)
from tests.support.traffic import measured

MINUTES_PER_DAY = 1440
NOISE_LENGTH = 64_000
# Maximum number of times each query may shuffle the full set of response bodies.
EXPECTED_BODY_SHUFFLES = {
    feeds.daily_ledger_close: 0,
    journaling.stream_unified_journal: 0,
    streams.stream_changed_trades: 0,
    streams.stream_new_fills: 1,
    journaling.stream_derivative_journal: 0,
    streams.stream_snapshots: 1,
    journaling.stream_spot_journal: 0,
    feeds.merge_polled_fills: 0,
    journaling.encode_journal_pages: 0,
    journaling.unified_journal: 0,
    feeds.quarantine_responses: 0,
    feeds.archive_landed_polls: 1,
}


def make_incompressible_text(seed: int) -> str:
    """Return random hex text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(NOISE_LENGTH // 2).hex()


def make_polls(polls_per_day: int) -> list[dict]:
    """Build three days of polls for both venues, including one retried response that lands days after its poll."""
    rows = []
    for minutes in (
        day * MINUTES_PER_DAY + 10 * n for day in range(3) for n in range(polls_per_day)
    ):
        rows += [
            *make_inverse_poll(minutes, [make_fill(minutes)]),
            make_response("spot_fills", [make_spot_fill(minutes)], minutes + 1),
        ]
    return [
        *rows,
        make_response(
            "spot_fills",
            [make_spot_fill()],
            1,
            landed_ts=at_minute(2 * MINUTES_PER_DAY),
        ),
    ]


def pad_response_bodies(rows: list[dict]) -> list[dict]:
    """Return the responses with padded bodies. A quarter of the padding is incompressible."""
    paddings = (
        make_incompressible_text(n) + "x" * 3 * NOISE_LENGTH for n in range(len(rows))
    )
    return [
        {**row, "body": json.dumps({**json.loads(row["body"]), "note": padding})}
        for row, padding in zip(rows, paddings)
    ]


def write_multi_file_tables(
    tables_dir, responses: list[dict], **other_tables: list[dict]
) -> str:
    """Write the tables, splitting responses across enough files to use all cores, as a large table would."""
    path = write_tables(tables_dir, **other_tables)
    (tables_dir / "poll_responses.parquet").unlink()
    for file_index in range(4):
        append_to_table(tables_dir, "poll_responses", responses[file_index::4])
    return path


@pytest.mark.parametrize("query", EXPECTED_BODY_SHUFFLES)
def test_response_bodies_are_compressed_and_not_shuffled_unnecessarily(
    spark, tmp_path, as_if_large, query
):
    responses = pad_response_bodies(make_polls(4))
    tables_dir = write_multi_file_tables(tmp_path / "tables", responses)
    with measured(spark, tmp_path / "log") as metrics:
        query(spark, tables_dir).collect()
    assert 0 < metrics.written < 0.6 * sum(len(row["body"]) for row in responses)
    assert metrics.shuffled < (
        EXPECTED_BODY_SHUFFLES[query] + 0.5
    ) * NOISE_LENGTH * len(responses)


def test_invalid_spot_fills_are_quarantined_once_without_shuffling_valid_fills(
    spark, tmp_path, as_if_large
):
    valid_responses = [
        make_response(
            "spot_fills", [make_spot_fill(n, fill_id=make_incompressible_text(n))], n
        )
        for n in range(12)
    ]
    first_attempt, retry, single_attempt = (
        make_response("spot_fills", [make_spot_fill(price="NaN")], minutes)
        for minutes in (20, 20, 30)
    )
    journaler = Journaler(
        spark, f"{tmp_path}/journal", f"{tmp_path}/state", markets=[SPOT]
    )
    with measured(spark, tmp_path / "log") as metrics:
        journaler.take(
            frame(
                spark,
                "poll_responses",
                [*valid_responses, first_attempt, retry, retry, single_attempt],
            ),
            batch=0,
        )
    quarantined_rows = collect_sorted_rows(
        journaler.journal.quarantine.records.read(), "response_id", "reason"
    )
    assert quarantined_rows == [
        (row["response_id"], "unreadable_amount") for row in (retry, single_attempt)
    ]
    assert metrics.shuffled < 6 * NOISE_LENGTH


def test_recovery_check_shuffles_only_requests_with_failures(
    spark, tmp_path, as_if_large
):
    valid_responses = [
        make_response("inverse_fills", [], n, symbol=make_incompressible_text(n))
        for n in range(12)
    ]
    attempts = [(20, 500), (20, 200), (30, 500)]
    failed, retry, unrecovered = (
        make_response("inverse_fills", [], minutes, status=status)
        for minutes, status in attempts
    )
    journaler = Journaler(spark, f"{tmp_path}/journal", f"{tmp_path}/state")
    with measured(spark, tmp_path / "log") as metrics:
        journaler.take(
            frame(
                spark,
                "poll_responses",
                [*valid_responses, failed, failed, retry, unrecovered],
            )
        )
    quarantined_rows = collect_sorted_rows(
        journaler.journal.quarantine.responses.read(), "response_id", "recovered"
    )
    assert quarantined_rows == [
        (failed["response_id"], True),
        (unrecovered["response_id"], False),
    ]
    assert metrics.shuffled < 6 * NOISE_LENGTH


@pytest.mark.parametrize("query", [feeds.daily_ledger_close, feeds.merge_polled_fills])
def test_stored_fills_absent_from_polls_are_shuffled_only_once(
    spark, tmp_path, as_if_large, query
):
    stored_fills = [
        make_fill(
            n % 3 * MINUTES_PER_DAY,
            account_id=2 + n,
            order_id=make_incompressible_text(n),
        )
        for n in range(60)
    ]
    tables_dir = write_multi_file_tables(
        tmp_path / "tables", make_polls(1), **{INVERSE.feed: stored_fills}
    )
    with measured(spark, tmp_path / "log") as metrics:
        assert query(spark, tables_dir).collect()
    assert metrics.shuffled < 1.5 * NOISE_LENGTH * len(stored_fills)


def test_overlapping_polls_round_trip_and_compress_better_than_gzip_level_1(
    spark, tmp_path
):
    fills = [
        make_fill(n, price=100 + n % 37, order_id=make_incompressible_text(n)[:16])
        for n in range(320)
    ]
    responses_df = frame(
        spark,
        "poll_responses",
        [make_response("inverse_fills", fills[n : n + 20], n) for n in range(300)],
    )
    write_to_landing(responses_df, str(tmp_path), compressed=True)
    file_contents = [path.read_bytes() for path in tmp_path.glob("*.json.gz")]
    assert collect_sorted_rows(
        read_landed_responses(spark, str(tmp_path))
    ) == collect_sorted_rows(responses_df)
    assert sum(map(len, file_contents)) < 0.85 * sum(
        len(gzip.compress(gzip.decompress(content), 1)) for content in file_contents
    )


def test_landing_staging_and_archive_total_less_than_twice_incompressible_size(
    spark, tmp_path
):
    responses = pad_response_bodies(make_polls(4))
    tables_dir = write_multi_file_tables(tmp_path / "tables", responses)
    with measured(spark, tmp_path / "log") as metrics:
        manifest = feeds.archive_landed_polls(spark, tables_dir).collect()
    assert sum(row.body_bytes for row in manifest) == sum(
        len(row["body"]) for row in responses
    )
    assert metrics.written < 2 * NOISE_LENGTH * len(responses)
