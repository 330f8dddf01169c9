"""Queries for ingesting and monitoring venue feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.feeds import health, paging, records
from fillbook.feeds.responses import select_replies
from fillbook.jobs.archive import archive_polls
from fillbook.jobs.closing import close_days
from fillbook.jobs.history import merge_fills
from fillbook.jobs.intake import (
    load_feeds,
    load_closed_pnl_for_open_symbols,
    screen_responses,
)
from fillbook.operators.rows import conform_to_schema, union_all
from fillbook.plans.inputs import read_checked_polls
from fillbook.runtime import new_scratch_path, run_concurrently
from fillbook.sources.replay import landed
from fillbook.sources.tables import read_fills, read_table
from fillbook.trading.fills import (
    FILL_KEY,
    FILL_VALUE_COLUMNS,
    union_raw_fills,
    parse_fills,
)

_LISTING_SCHEMA = "response_id bigint, pos int, account_id bigint, poll_ts timestamp"
_AMOUNTS_SCHEMA = "exec_price double, exec_qty double, exec_value double, exec_fee double, closed_size double"
_CLOSED_PNL_SCHEMA = f"""{_LISTING_SCHEMA}, contract_type string, symbol string, order_id string, side string,
    closed_size double, pnl double, closed_ts timestamp, field_names array<string>"""


def scan_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polled positions as typed rows, including flat positions."""
    return conform_to_schema(
        _load_feed(spark, folder, "positions"),
        f"""{_LISTING_SCHEMA}, page int, contract_type string, symbol string, side string,
        size double, position_value double, entry_price double""",
    )


def scan_inverse_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polled inverse fills as typed rows, with the names of fields that failed to parse."""
    return conform_to_schema(
        _load_feed(spark, folder, "inverse_fills"),
        f"""{_LISTING_SCHEMA}, page int, fill_id string, order_id string, symbol string, cross_seq string, side string,
        exec_type string, {_AMOUNTS_SCHEMA}, exec_ts timestamp, exec_date_utc date, exec_time_utc string,
        unparsed array<string>""",
        unparsed=_field_names_sql("unparsed"),
    )


def scan_linear_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polled linear fills as typed rows, with the names of fields that failed to parse or are not in the schema."""
    return conform_to_schema(
        _load_feed(spark, folder, "linear_fills"),
        f"""{_LISTING_SCHEMA}, page int, fill_id string, order_id string, symbol string, side string, exec_type string,
        {_AMOUNTS_SCHEMA}, exec_ts timestamp, unparsed array<string>, extra_fields array<string>""",
        unparsed=_field_names_sql("unparsed"),
        extra_fields=_field_names_sql("extra"),
    )


def scan_spot_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Load polled spot fills as typed rows. Fills missing required fields are quarantined."""
    return conform_to_schema(
        _load_feed(spark, folder, "spot_fills"),
        f"""{_LISTING_SCHEMA}, page int, fill_id string, order_id string, product_id string, side string,
        price double, size double, commission double, fill_ts timestamp, fill_date date, fill_time string""",
    )


def scan_closed_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polled closed PnL records, with the field names present in each raw record."""
    return conform_to_schema(
        _load_feed(spark, folder, "closed_pnl"),
        _CLOSED_PNL_SCHEMA,
        field_names=_field_names_sql("record"),
    )


def closed_pnl_open_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Load each complete poll's closed PnL records for symbols with an open position in that poll."""
    with landed(read_table(spark, folder, "poll_responses")) as landing:
        table = load_closed_pnl_for_open_symbols(
            spark, landing, new_scratch_path(spark, "results")
        )
    return conform_to_schema(
        table.read(), _CLOSED_PNL_SCHEMA, field_names=_field_names_sql("record")
    )


def primary_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trader's primary spot wallet from their latest wallet listing."""
    return records.get_primary_wallets(
        select_replies(read_checked_polls(spark, folder))
    )


def quarantine_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid venue and journal responses, with the failure reason and whether a retry succeeded."""

    def load_quarantined_responses(source: str) -> DataFrame:
        with landed(read_table(spark, folder, source)) as landing:
            output_path = new_scratch_path(spark, source)
            quarantine = screen_responses(
                spark, landing, output_path, of_journals=source == "journal_responses"
            )
        return quarantine.responses.read().withColumn("source", F.lit(source))

    return conform_to_schema(
        union_all(
            run_concurrently(
                spark,
                lambda: load_quarantined_responses("poll_responses"),
                lambda: load_quarantined_responses("journal_responses"),
            )
        ),
        """source string, response_id bigint, account_id bigint, poll_ts timestamp,
        status int, reason string, recovered boolean""",
    )


def merge_polled_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Merge polled fills into the fill history and return every fill with its merge action."""
    responses = read_table(spark, folder, "poll_responses")
    history = merge_fills(
        responses, read_fills(spark, folder), new_scratch_path(spark, "history")
    )
    fills = parse_fills(union_raw_fills(history.read()), FILL_VALUE_COLUMNS)
    merged = fills.join(history.sightings.read(), FILL_KEY, "left").fillna(
        {"action": "kept"}
    )
    return conform_to_schema(
        merged,
        """contract_type string, account_id bigint, fill_id string, instrument string, side string,
        price double, quantity double, fee double, fill_ts timestamp, action string""",
    )


def daily_ledger_close(spark: SparkSession, folder: str) -> DataFrame:
    """Load each day's polls into the fill history and ledger, and return the new or restated daily totals."""
    with landed(read_table(spark, folder, "poll_responses")) as landing:
        return close_days(
            spark, landing, read_fills(spark, folder), new_scratch_path(spark, "books")
        ).totals.read()


def archive_landed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Archive landed polls by day and return a manifest with checksums, built by reading the archive back."""
    with landed(read_table(spark, folder, "poll_responses")) as landing:
        return archive_polls(
            spark, landing, new_scratch_path(spark, "archive")
        ).manifest()


def paging_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find paginated fill listings with missing pages, early termination or duplicate fills."""
    return paging.find_pagination_gaps(read_checked_polls(spark, folder))


def feed_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's observed fields to detect schema drift: fields that are added, removed or become null."""
    return health.compute_schema_drift(
        select_replies(read_checked_polls(spark, folder))
    )


def poll_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of over ten minutes without a complete poll, per account and venue."""
    return health.find_outages(read_checked_polls(spark, folder))


def _load_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    with landed(
        read_table(spark, folder, "poll_responses").filter(F.col("feed") == feed)
    ) as landing:
        return (
            load_feeds(spark, landing, new_scratch_path(spark, "feeds"), [feed])
            .tables[feed]
            .read()
        )


def _field_names_sql(fields: str) -> str:
    return f"sort_array(array_distinct(coalesce(map_keys({fields}), array())))"
