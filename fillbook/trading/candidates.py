"""Build journal candidates: the latest opening trade per instrument in each poll."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.feeds.records import (
    explode_fill_records,
    list_sort_key,
    extract_fills,
    with_trading_records,
)
from fillbook.feeds.responses import POLL_KEY, POLL_REQUEST_KEY
from fillbook.markets import LINEAR, MARKETS, Market, case_by_market
from fillbook.operators.filters import KeyBloomFilter, is_small_input
from fillbook.operators.ordered import get_block_rows
from fillbook.operators.rows import first_per_key
from fillbook.runtime import run_concurrently
from fillbook.trading.fills import INSTRUMENT_KEY, IS_SPOT
from fillbook.trading.trades import (
    price_trades,
    select_trade_fills,
    aggregate_trade_totals,
)

RECORD_FIELDS = [
    "trade_ref",
    "side",
    "price",
    "quantity",
    "exec_value",
    "fee",
    "trade_ts",
]
CANDIDATE_COLUMNS = [
    *POLL_KEY,
    *INSTRUMENT_KEY,
    *RECORD_FIELDS,
    "entry_price",
    "rank_ts",
    "arrival",
]

# Polls with at least this many responses are too large for a single task.
_LARGE_POLL_THRESHOLD = 1000


def aggregate_polled_trades(
    replies_df: DataFrame, markets: Collection[Market] = MARKETS
) -> DataFrame:
    """Aggregate each poll's replies into trade totals, with each trade's earliest list position in ``first_listed``.

    Duplicate fills within a poll are counted separately. In the linear market, each becomes its own trade.
    """
    fills_df = select_trade_fills(extract_fills(replies_df, markets, "'fill' AS role"))
    return _aggregate_per_poll(fills_df).drop("role")


def build_candidates(
    validated_df: DataFrame, markets: Collection[Market] = MARKETS, stored: bool = False
) -> DataFrame:
    """One candidate per complete poll, contract type and instrument, from checked responses.

    A derivative symbol has one only while the poll shows a position in it, on either side. Spot has
    no positions, so every product that was bought has one. Incomplete polls give none, since acting
    on part of a poll could log a stale trade. ``arrival`` is when the poll had landed. Equally new
    derivative trades go by which is listed first, spot orders by the lowest order id.

    Fills, positions and the requests themselves travel together, told apart by their ``role``, so that
    the responses are read once. A poll's rows meet only when two at most are left for each instrument.

    That takes four shuffles. If the responses are ``stored`` or cached, and so the same at every read, their
    envelopes are read first, and only the long polls among them take that way. The others need one shuffle.
    """
    if not stored or is_small_input(validated_df):
        return _select_candidates(
            _extract_poll_contents(
                _resolve_request_outcomes(validated_df, markets), markets
            )
        )
    spark = validated_df.sparkSession
    (response_count, max_poll_size), repeated_request_filter = run_concurrently(
        spark,
        validated_df.groupBy(*POLL_KEY)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first,
        lambda: KeyBloomFilter(validated_df.select(*POLL_REQUEST_KEY), at_least=2),
    )
    size_threshold = min(_LARGE_POLL_THRESHOLD, get_block_rows(spark))
    large_poll_filter = (
        KeyBloomFilter(validated_df.select(*POLL_KEY), at_least=size_threshold)
        if max_poll_size >= size_threshold
        else None
    )
    small_polls_df = (
        large_poll_filter.failing(validated_df) if large_poll_filter else validated_df
    )
    contents_df = _extract_poll_contents(
        _resolve_outcomes_with_partial_shuffle(
            small_polls_df, markets, repeated_request_filter
        ),
        markets,
    )
    # Scale the partition count with the input so that aggregations and sorts do not spill.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, response_count // get_block_rows(spark)
    )
    candidates_df = _select_candidates(
        contents_df.repartition(num_partitions, *POLL_KEY)
    )
    return (
        candidates_df.unionByName(
            build_candidates(large_poll_filter.passing(validated_df), markets)
        )
        if large_poll_filter
        else candidates_df
    )


def _select_candidates(contents_df: DataFrame) -> DataFrame:
    """Select candidates from :func:`_extract_poll_contents` output, without a shuffle if it is partitioned by poll."""
    totals_df = _aggregate_per_poll(contents_df, F.max("arrival").alias("arrival"))
    order_by = [
        F.desc("rank_ts"),
        F.expr(f"if({IS_SPOT}, NULL, first_listed)"),
        "trade_ref",
    ]
    poll_window = Window.partitionBy(*POLL_KEY)
    instrument_window = Window.partitionBy(*POLL_KEY, *INSTRUMENT_KEY)
    candidates_df = (
        first_per_key(
            totals_df.filter("opening OR role != 'fill'"),
            [*POLL_KEY, *INSTRUMENT_KEY, "role"],
            order_by,
        )
        .withColumns(
            {
                "arrival": F.max("arrival").over(poll_window),
                "failed": F.expr("any(role = 'failure')").over(poll_window),
            }
        )
        .withColumn("held", F.expr("any(role = 'position')").over(instrument_window))
        .filter(f"role = 'fill' AND NOT failed AND (held OR {IS_SPOT})")
    )
    return price_trades(candidates_df).select(*CANDIDATE_COLUMNS)


def _resolve_request_outcomes(
    validated_df: DataFrame, markets: Collection[Market]
) -> DataFrame:
    """Return one row per request with its ``arrival`` and either its reply's ``records`` or a ``fault``."""
    best_response_sql = "max_by(struct(response_id, fault, records), struct(fault IS NULL, response_id)) AS best"
    return (
        with_trading_records(validated_df, markets)
        .groupBy(*POLL_REQUEST_KEY)
        .agg(F.max("landed_ts").alias("arrival"), F.expr(best_response_sql))
        .select(*POLL_REQUEST_KEY, "arrival", "best.*")
    )


def _resolve_outcomes_with_partial_shuffle(
    validated_df: DataFrame,
    markets: Collection[Market],
    repeated_request_filter: KeyBloomFilter,
) -> DataFrame:
    """Resolve request outcomes, shuffling only repeated requests. The rest use their single response directly."""
    resolved_df = _resolve_request_outcomes(
        repeated_request_filter.passing(validated_df), markets
    )
    single_response_df = with_trading_records(
        repeated_request_filter.failing(validated_df), markets
    ).withColumn("arrival", F.col("landed_ts"))
    return single_response_df.select(*resolved_df.columns).unionByName(resolved_df)


def _extract_poll_contents(
    outcomes_df: DataFrame, markets: Collection[Market]
) -> DataFrame:
    """Extract typed trade fills and open positions, plus a placeholder row per request carrying its ``arrival``.

    Position rows store the position value in ``exec_value``.
    """
    role_sql = """
        CASE WHEN fault IS NOT NULL THEN 'failure' WHEN record IS NULL THEN 'request'
             WHEN feed = 'positions' THEN 'position' ELSE 'fill' END AS role
    """
    padded_records = F.expr("concat(coalesce(records, array()), array(NULL))")
    exploded_df = explode_fill_records(
        outcomes_df,
        padded_records,
        markets,
        role_sql,
        "arrival",
        "record.position_value",
    )
    with_value_df = exploded_df.withColumn(
        "exec_value", F.expr("if(role = 'position', position_value, exec_value)")
    )
    return select_trade_fills(with_value_df, besides="role != 'fill'").filter(
        "role != 'position' OR exec_value > 0"
    )


def _aggregate_per_poll(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    occurrence_key = F.expr(case_by_market({LINEAR: "if(role = 'fill', place, NULL)"}))
    keyed_df = df.withColumn("place", list_sort_key()).withColumn(
        "listing", occurrence_key
    )
    totals_df = aggregate_trade_totals(
        keyed_df,
        [*POLL_KEY, "listing", "role"],
        [F.min("place").alias("first_listed"), *extra_aggs],
    )
    return totals_df.drop("listing")
