"""Journal review reports: changes between reads, duplicate or incorrect entries, and performance by tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.properties import property_type, typed_values
from fillbook.journal.entries import ENTRY_PROPERTIES, entries, truncate_entry_date
from fillbook.journal.pages import (
    PAGE_KEY,
    READ_KEY,
    get_complete_reads,
    extract_pages,
    filter_replies_by_reads,
    with_properties,
)
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.ordered import ordered_groups, previous_non_null
from fillbook.operators.rows import with_columns_evaluated_once
from fillbook.runtime import materialize
from fillbook.sources.tables import FillTables
from fillbook.trading.trades import get_stored_trades


def detect_page_changes(validated_responses: DataFrame) -> DataFrame:
    """Return the pages added, edited or removed between consecutive complete reads, with the changed properties."""
    reads = ordered_groups(
        get_complete_reads(validated_responses), ["account_id"], ["poll_ts"]
    )
    # Map each read to the comparisons it is part of (at most two), so it only has to be parsed once.
    comparison_reads = materialize_lookup(
        reads.running(previous_ts=previous_non_null("poll_ts"))
        .rows()
        .filter("previous_ts IS NOT NULL")
        .withColumnRenamed("poll_ts", "later_ts")
        .selectExpr(
            "*", "stack(2, later_ts, true, previous_ts, false) AS (poll_ts, is_later)"
        )
    )
    versions = (
        join_skewed(
            extract_pages(
                filter_replies_by_reads(validated_responses, comparison_reads)
            ),
            comparison_reads,
            READ_KEY,
        )
        .withColumn("properties", F.expr("coalesce(properties, map())"))
        .groupBy(
            "account_id", F.col("later_ts").alias("poll_ts"), "page_id", "previous_ts"
        )
        .agg(
            F.expr("any_value(if(is_later, properties, NULL), true) AS later"),
            F.expr("any_value(if(is_later, NULL, properties), true) AS earlier"),
        )
        .filter("NOT map_entries(earlier) <=> map_entries(later)")
    )
    names = F.array_union(F.map_keys("earlier"), F.map_keys("later"))
    changed_names = F.sort_array(F.filter(names, _property_differs))
    change_type = """
        CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed'
             WHEN size(changed_properties) > 0 THEN 'edited' END
    """
    return (
        with_columns_evaluated_once(
            versions, changed_properties=F.coalesce(changed_names, F.array())
        )
        .withColumn("change", F.expr(change_type))
        .filter("change IS NOT NULL")
        .drop("earlier", "later")
    )


def _property_differs(name: Column) -> Column:
    """Check whether a property's decoded value changed, decoding only when the raw JSON differs."""

    def decode(raw_json: Column) -> Column:
        document = F.try_parse_json(raw_json)
        prop_type = property_type(document)
        return F.struct(
            prop_type.alias("type"), *typed_values(raw_json, document, prop_type)
        )

    old = F.col("earlier")[name]
    new = F.col("later")[name]
    in_both = F.map_contains_key("earlier", name) & F.map_contains_key("later", name)
    return (
        F.when(~in_both, True)
        .when(old.eqNullSafe(new), False)
        .otherwise(decode(old) != decode(new))
    )


def find_duplicate_entries(pages: DataFrame) -> DataFrame:
    """Return duplicate pages for the same trade, each with the ID of the page to keep (the earliest created)."""
    property_specs = {
        name: ENTRY_PROPERTIES[name]
        for name in ("asset", "entry_price", "entry_date", "side", "exchange")
    }
    dedup_key = ["account_id", *property_specs]
    page_entries = materialize(
        with_properties(pages, **property_specs)
        .filter("asset IS NOT NULL AND entry_date IS NOT NULL")
        .select(*dedup_key, "page_id", "created_ts")
    )
    duplicate_groups = (
        page_entries.groupBy(*dedup_key)
        .agg(
            F.expr(
                "min(struct(created_ts IS NULL, created_ts, page_id)).page_id AS kept_page_id"
            ),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_skewed(page_entries, duplicate_groups, dedup_key)
        .filter("page_id != kept_page_id")
        .select(*PAGE_KEY, "kept_page_id", "copies", "asset", "entry_date")
    )


def audit_entries(pages: DataFrame, fills: FillTables) -> DataFrame:
    """Reconcile pages against opening trades with the same account, asset, side and entry second.

    Pages missing an asset, side or date are skipped. ``status`` is ``confirmed`` if a matching trade
    has the page's price, otherwise ``price_differs`` or ``no_trade``.
    """
    property_specs = {
        name: ENTRY_PROPERTIES[name]
        for name in ("asset", "side", "entry_date", "entry_price")
    }
    join_key = ["account_id", "asset", "side", "second"]
    page_entries = (
        with_properties(pages, **property_specs)
        .withColumn("second", truncate_entry_date("entry_date"))
        .dropna(subset=join_key)
    )

    trade_entries = entries(
        get_stored_trades(fills).filter("opening")
    ).withColumnRenamed("entry_date", "second")
    price_counts = materialize(
        trade_entries.groupBy(*join_key, "entry_price").agg(
            F.count("*").alias("at_price")
        )
    )
    trade_stats = price_counts.groupBy(*join_key).agg(
        F.sum("at_price").alias("trades"),
        F.min("entry_price").alias("lowest_price"),
        F.max("entry_price").alias("highest_price"),
    )
    joined = join_skewed(
        join_skewed(page_entries, trade_stats, join_key, "left"),
        price_counts,
        [*join_key, "entry_price"],
        "left",
    )
    status = "CASE WHEN at_price > 0 THEN 'confirmed' WHEN trades > 0 THEN 'price_differs' ELSE 'no_trade' END"
    return joined.selectExpr(
        *PAGE_KEY,
        *property_specs,
        "coalesce(trades, 0) AS trades",
        "lowest_price",
        "highest_price",
        f"{status} AS status",
    )


def compute_tag_performance(pages: DataFrame) -> DataFrame:
    """Compute page counts and closed-trade return statistics per account and tag."""
    tagged = with_properties(
        pages,
        tags=("Tags", "multi_select"),
        entry_price=ENTRY_PROPERTIES["entry_price"],
        exit_price=("Exit Price", "number"),
        side=ENTRY_PROPERTIES["side"],
    )
    trade_return = """
        if(entry_price > 0 AND exit_price > 0, exit_price / entry_price - 1, NULL)
        * CASE side WHEN 'Long' THEN 1 WHEN 'Short' THEN -1 END AS result
    """
    return (
        tagged.selectExpr(
            "account_id", trade_return, "explode(array_distinct(tags)) AS tag"
        )
        .filter("tag IS NOT NULL")
        .groupBy("account_id", "tag")
        .agg(
            F.count("*").alias("pages"),
            F.count("result").alias("closed"),
            F.expr("count_if(result > 0) AS wins"),
            F.avg("result").alias("mean_return"),
            F.max("result").alias("best_return"),
            F.min("result").alias("worst_return"),
        )
    )
