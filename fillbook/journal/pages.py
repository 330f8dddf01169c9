"""Parse journal pages from database responses.

A *read* is the set of responses with the same account and ``poll_ts``. An account's *current journal*
consists of the pages in its latest complete read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.feeds.records import LIST_ORDER
from fillbook.feeds.responses import (
    JOURNAL_REQUEST_KEY,
    select_replies,
    summarize_requests,
)
from fillbook.functions.json_text import parse_json_array, list_size
from fillbook.functions.properties import plain_value, property_type, typed_values
from fillbook.functions.values import iso_time
from fillbook.operators.joins import join_skewed
from fillbook.operators.rows import first_per_key, with_columns_evaluated_once

READ_KEY = ["account_id", "poll_ts"]
PAGE_KEY = ["account_id", "page_id"]

_PAGE_SCHEMA = "struct<id:string,created_time:string,last_edited_time:string,properties:map<string,string>>"


def get_complete_reads(validated_responses: DataFrame) -> DataFrame:
    """Return the ``account_id`` and ``poll_ts`` of every complete read."""
    reads = (
        summarize_requests(validated_responses, JOURNAL_REQUEST_KEY)
        .groupBy(*READ_KEY)
        .agg(F.bool_and("answered").alias("complete"))
    )
    return reads.filter("complete").select(*READ_KEY)


def get_latest_reads(validated_responses: DataFrame) -> DataFrame:
    """Return the ``account_id`` and ``poll_ts`` of each account's latest complete read."""
    return (
        get_complete_reads(validated_responses)
        .groupBy("account_id")
        .agg(F.max("poll_ts").alias("poll_ts"))
    )


def filter_replies_by_reads(
    validated_responses: DataFrame, reads: DataFrame
) -> DataFrame:
    """Return the replies that belong to the given reads."""
    return select_replies(
        join_skewed(
            validated_responses, reads.select(*READ_KEY), READ_KEY, "left_semi"
        ),
        JOURNAL_REQUEST_KEY,
    )


def extract_pages(journal_replies: DataFrame) -> DataFrame:
    """Extract the pages of each read, with ``properties`` mapping names to JSON strings in source order.

    Pages within a read and property names within a page are deduplicated, keeping the first occurrence.
    """
    elements = F.posexplode(parse_json_array("body", ["results"], _PAGE_SCHEMA)).alias(
        "pos", "listed"
    )
    pages = (
        journal_replies.select(*READ_KEY, "page", "response_id", elements)
        .select(
            *READ_KEY,
            *LIST_ORDER,
            F.col("listed.id").alias("page_id"),
            iso_time("listed.created_time").alias("created_ts"),
            iso_time("listed.last_edited_time").alias("edited_ts"),
            _deduplicate_properties(F.col("listed.properties")).alias("properties"),
        )
        .filter("page_id IS NOT NULL")
    )
    return first_per_key(pages, [*READ_KEY, "page_id"], LIST_ORDER).drop(*LIST_ORDER)


def current_pages(validated_responses: DataFrame) -> DataFrame:
    """Return the pages in each account's current journal."""
    return extract_pages(
        filter_replies_by_reads(
            validated_responses, get_latest_reads(validated_responses)
        )
    )


def with_properties(pages: DataFrame, **property_specs: tuple[str, str]) -> DataFrame:
    """Replace ``properties`` with one column per (name, type) spec; null where a page has no such property."""
    documents = {
        column: F.try_parse_json(F.col("properties")[name])
        for column, (name, _) in property_specs.items()
    }
    values = {
        column: plain_value(F.col(column), prop_type)
        for column, (_, prop_type) in property_specs.items()
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(pages, **documents).drop("properties"), **values
    )


def explode_properties(pages: DataFrame) -> DataFrame:
    """Return one row per page property, with its ``pos``, ``name``, ``type``, JSON ``text`` and parsed ``document``."""
    exploded = pages.select(
        "*", F.posexplode("properties").alias("pos", "name", "text")
    ).drop("properties")
    return with_columns_evaluated_once(
        with_columns_evaluated_once(exploded, document=F.try_parse_json("text")),
        type=property_type(F.col("document")),
    )


def explode_decoded_properties(pages: DataFrame) -> DataFrame:
    """Return one row per page property, with its value decoded into the column for its type."""
    return explode_properties(pages).select(
        *PAGE_KEY,
        "name",
        "type",
        *typed_values(F.col("text"), F.col("document"), F.col("type")),
    )


def summarize_replies(journal_replies: DataFrame) -> DataFrame:
    """Return each reply's result count, plus its body size and SHA-256 checksum for verifying copies."""
    return journal_replies.select(
        "account_id",
        "page",
        "poll_ts",
        "response_id",
        list_size(parse_json_array("body", ["results"], "struct<id:string>")).alias(
            "listed"
        ),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def _deduplicate_properties(properties: Column) -> Column:
    names = F.array_distinct(F.map_keys(properties))
    deduplicated = F.map_from_arrays(
        names, F.transform(names, lambda name: properties[name])
    )
    return F.when(F.size(names) < F.size(properties), deduplicated).otherwise(
        properties
    )
