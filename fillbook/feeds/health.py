"""Feed health monitoring: schema drift, completeness, reliability and outages."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.feeds.records import FEED_RECORD_PATHS, record_list
from fillbook.feeds.responses import POLL_KEY, POLL_REQUEST_KEY, summarize_requests
from fillbook.functions.times import HOUR, period_start, seconds_between
from fillbook.operators.ordered import ordered_groups, previous_non_null, row_number
from fillbook.runtime import materialize

SPOT_VENUE_FEEDS = ("spot_fills", "accounts")


def compute_schema_drift(replies: DataFrame) -> DataFrame:
    """Count records where each feed's fields are present, null or absent, with first and last seen times."""
    records = F.coalesce(
        *(
            F.when(F.col("feed") == feed, record_list(feed))
            for feed in FEED_RECORD_PATHS
        )
    )
    # Feeds have few distinct field sets, so aggregating first leaves far fewer rows to explode.
    field_set_counts = materialize(
        replies.select("feed", "poll_ts", F.explode(records).alias("record"))
        .filter("record IS NOT NULL")
        .groupBy(
            "feed",
            F.map_keys("record").alias("fields"),
            F.expr("map_keys(map_filter(record, (field, text) -> text IS NULL))").alias(
                "null_fields"
            ),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("poll_ts").alias("first_seen"),
            F.max("poll_ts").alias("last_seen"),
        )
    )
    feed_totals = field_set_counts.groupBy("feed").agg(F.sum("records").alias("total"))
    return (
        field_set_counts.withColumn("field", F.explode(F.array_distinct("fields")))
        .groupBy("feed", "field")
        .agg(
            F.sum("records").alias("records"),
            F.expr("sum(if(array_contains(null_fields, field), records, 0)) AS nulls"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(feed_totals, "feed")
        .selectExpr(
            "feed",
            "field",
            "records",
            "nulls",
            "total - records AS absent",
            "first_seen",
            "last_seen",
        )
    )


def build_poll_manifest(
    validated: DataFrame, records: DataFrame, feeds: Collection[str]
) -> DataFrame:
    """Count responses, requests, replies and ``records`` rows per poll and feed, and flag ``complete`` polls."""
    feed_counts = (
        validated.groupBy(*POLL_REQUEST_KEY)
        .agg(
            F.count_distinct("response_id").alias("responses"),
            F.expr("bool_or(fault IS NULL) AS answered"),
        )
        .groupBy(*POLL_KEY, "feed")
        .agg(
            F.sum("responses").alias("responses"),
            F.count("*").alias("requests"),
            F.count_if("answered").alias("replies"),
        )
    )
    return (
        feed_counts.withColumn(
            "complete",
            F.expr("bool_and(replies = requests)").over(Window.partitionBy(*POLL_KEY)),
        )
        .filter(F.col("feed").isin(*feeds))
        .join(
            records.groupBy(*POLL_KEY, "feed").agg(F.count("*").alias("records")),
            [*POLL_KEY, "feed"],
            "left",
        )
        .fillna({"records": 0})
    )


def compute_feed_reliability(validated: DataFrame) -> DataFrame:
    """Count requests, distinct responses, failures and retry outcomes per feed and hour.

    A request failed on its first attempt if the response with the lowest id is invalid. It counts as
    recovered if a retry succeeded, and as lost otherwise.
    """
    return (
        validated.select(*POLL_REQUEST_KEY, "response_id", "fault")
        .distinct()
        .groupBy(*POLL_REQUEST_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.count("fault").alias("failures"),
            F.expr(
                "coalesce(min_by(fault IS NOT NULL, response_id), true) AS failed_at_first"
            ),
        )
        .groupBy("feed", period_start("poll_ts", HOUR).alias("hour_ts"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("responses").alias("responses"),
            F.sum("failures").alias("failed_responses"),
            F.count_if("failed_at_first").alias("first_failures"),
            F.expr(
                "count_if(failed_at_first AND failures < responses) AS recovered_requests"
            ),
            F.expr("count_if(failures = responses) AS lost_requests"),
        )
    )


def find_outages(
    validated: DataFrame, gap_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find long gaps between consecutive complete polls per account and venue, and count the failed polls in each."""
    venue = F.when(F.col("feed").isin(*SPOT_VENUE_FEEDS), "spot").otherwise(
        "derivatives"
    )
    polls = (
        summarize_requests(validated)
        .groupBy(*POLL_KEY)
        .agg(
            F.bool_and("answered").alias("complete"),
            F.collect_set(venue).alias("venues"),
        )
        .select(*POLL_KEY, "complete", F.explode("venues").alias("venue"))
    )
    return (
        ordered_groups(polls, ["account_id", "venue"], ["poll_ts"])
        .running(poll_no=row_number())
        .running(
            before=previous_non_null(
                F.expr("if(complete, struct(poll_ts, poll_no), NULL)")
            )
        )
        .rows()
        .filter("complete")
        .select(
            "account_id",
            "venue",
            F.col("before.poll_ts").alias("gap_start"),
            F.col("poll_ts").alias("gap_end"),
            seconds_between("before.poll_ts", "poll_ts").alias("gap_seconds"),
            F.expr("poll_no - before.poll_no - 1 AS failed_polls"),
        )
        .filter(F.col("gap_seconds") > gap_threshold.total_seconds())
    )
