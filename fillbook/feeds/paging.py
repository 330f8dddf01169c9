"""Pagination completeness checks for fills. A *listing* is the set of a poll's requests that differ only by page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.feeds.records import record_list
from fillbook.feeds.responses import POLL_KEY, POLL_REQUEST_KEY
from fillbook.functions.json_text import STRICT_JSON_OPTIONS
from fillbook.markets import MARKETS, SPOT
from fillbook.operators.joins import join_skewed
from fillbook.operators.rows import union_all, with_columns_evaluated_once
from fillbook.runtime import materialize

_LISTING_KEY = [name for name in POLL_REQUEST_KEY if name != "page"]


def find_pagination_gaps(validated: DataFrame) -> DataFrame:
    """Find listings that have missing or failed pages, duplicate fills across pages, or are truncated (``cut_short``).

    Spot pagination should continue while ``has_next`` is true, and derivative pagination until a page is empty.
    ``complete`` indicates whether the poll was still eligible for journaling.
    """
    requests = materialize(_summarize_page_requests(validated))
    fill_requests = requests.filter(
        F.col("feed").isin([market.feed for market in MARKETS])
    )
    duplicate_fills = (
        fill_requests.select(
            *_LISTING_KEY, F.explode("reply.fill_ids").alias("fill_id")
        )
        .groupBy(*_LISTING_KEY, "fill_id")
        .count()
        .filter("count > 1")
    )
    flagged_listings = (
        union_all([fill_requests, duplicate_fills])
        .groupBy(*_LISTING_KEY)
        .agg(
            F.min("response_id").alias("response_id"),
            F.max("page").alias("last_page"),
            F.expr("greatest(max(page), 0) - count_if(page >= 1) AS lost_pages"),
            F.expr("count(page) - count(reply) AS failed_pages"),
            F.count("fill_id").alias("repeated_fills"),
            F.expr("max_by(reply.goes_on <=> true, page) AS cut_short"),
        )
        .filter("cut_short OR lost_pages + failed_pages + repeated_fills > 0")
    )
    polls = requests.groupBy(*POLL_KEY).agg(
        F.expr("every(reply IS NOT NULL) AS complete")
    )
    return join_skewed(flagged_listings, polls, POLL_KEY).selectExpr(
        "response_id", "* EXCEPT (response_id)"
    )


def _summarize_page_requests(validated: DataFrame) -> DataFrame:
    """Return each request's lowest response id and a ``reply`` struct with distinct fill ids and a next-page flag."""
    record_arrays = [
        F.when(F.col("feed") == market.feed, record_list(market.feed, ("fill_id",)))
        for market in MARKETS
    ]
    parsed = with_columns_evaluated_once(
        validated,
        fill_ids=F.when(F.isnull("fault"), F.coalesce(*record_arrays)["fill_id"]),
    )
    has_next = (
        F.from_json("body", "has_next string", STRICT_JSON_OPTIONS)["has_next"]
        == "true"
    )
    expects_next_page = F.when(F.col("feed") == SPOT.feed, has_next).otherwise(
        F.array_size("fill_ids") > 0
    )
    fill_ids = F.array_distinct(F.array_compact("fill_ids"))
    reply = F.when(
        F.isnull("fault"),
        F.struct(
            "response_id",
            expects_next_page.alias("goes_on"),
            fill_ids.alias("fill_ids"),
        ),
    )
    summaries = with_columns_evaluated_once(parsed, reply=reply)
    return summaries.groupBy(*POLL_REQUEST_KEY).agg(
        F.min("response_id").alias("response_id"), F.max("reply").alias("reply")
    )
